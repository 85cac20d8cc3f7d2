"""Structured Streaming jobs: exactly-once ingest, first-arrival dedupe, live windows, alerts."""
