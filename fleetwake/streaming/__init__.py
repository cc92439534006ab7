"""Streaming jobs that update tables with exactly-once semantics and without dropping late data."""
