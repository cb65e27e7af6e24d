"""Structured Streaming jobs: restartable ingest and running aggregates over line feeds."""
