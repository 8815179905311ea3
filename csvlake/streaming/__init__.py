"""Incremental loads as Structured Streaming queries that survive restarts."""
