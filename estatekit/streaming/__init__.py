"""Structured Streaming jobs: snapshot ingest and running sale statistics."""
