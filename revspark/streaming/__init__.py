"""Structured Streaming versions of ingest, de-duplication, metrics and search."""
