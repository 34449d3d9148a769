"""Structured Streaming versions of the ingest and labelling jobs."""
