"""Structured Streaming ingestion of the entry feed and the tables kept current from it."""
