"""Structured Streaming jobs that update tables and models with exactly-once semantics."""
