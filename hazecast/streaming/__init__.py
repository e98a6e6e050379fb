"""Structured Streaming versions of the ingest, forecast and dashboard jobs."""
