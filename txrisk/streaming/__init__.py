"""Structured Streaming jobs: exactly-once ingest, live profiles and live scoring."""
