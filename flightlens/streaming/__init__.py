"""Structured Streaming jobs that update results incrementally as reports arrive."""
