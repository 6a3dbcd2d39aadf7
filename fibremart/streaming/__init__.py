"""Structured Streaming jobs over landed files: payment ingestion and running KPIs."""
