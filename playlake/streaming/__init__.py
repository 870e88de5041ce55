"""Structured Streaming versions of the ingest, the refined tables and the fetch accounting."""
