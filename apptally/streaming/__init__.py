"""Structured Streaming ingest of landing folders into the stored tables."""
