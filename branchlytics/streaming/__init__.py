"""Structured Streaming ingestion of the trip change feed."""
