"""Structured Streaming jobs; each ``start_*`` function returns a running query."""
