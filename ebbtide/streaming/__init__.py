"""Structured Streaming jobs: ingest, dedup, scoring and serving monitor."""
