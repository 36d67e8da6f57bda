"""Structured Streaming jobs: ingest bus messages, publish events, keep revenue current."""
