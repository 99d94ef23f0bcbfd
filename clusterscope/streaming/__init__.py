"""Structured Streaming jobs that ingest and score records as they arrive."""
