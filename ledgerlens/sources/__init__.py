"""Reading and writing tables, key-value sinks and synthetic tables."""
