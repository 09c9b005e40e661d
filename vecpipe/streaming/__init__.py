"""Structured Streaming jobs: continuous ingest, validation, statistics and scoring."""
