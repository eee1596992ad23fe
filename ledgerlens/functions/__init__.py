"""Column-level building blocks: predicates, metrics, parsers and text rules."""
