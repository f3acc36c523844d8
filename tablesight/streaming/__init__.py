"""Structured Streaming jobs: incremental file ingest and event-time burst detection."""
