"""Structured Streaming jobs for incremental snapshots and lifetime totals."""
