"""Structured Streaming jobs: ingest to fact tables, live panels, windowed counts, dedupe."""
