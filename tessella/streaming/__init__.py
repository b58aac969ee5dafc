"""Structured Streaming jobs: ingest, record join, running aggregates and products."""
