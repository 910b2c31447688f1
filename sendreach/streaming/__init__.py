"""Structured Streaming jobs: log ingestion, send detection and reach."""
