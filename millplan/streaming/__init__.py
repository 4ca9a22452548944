"""Structured Streaming jobs that update results incrementally as exports arrive."""
