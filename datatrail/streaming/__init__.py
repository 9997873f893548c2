"""Structured Streaming jobs: incremental ingestion with exactly-once output."""
