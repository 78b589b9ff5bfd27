"""Structured Streaming queries: poll ingestion, the continuous scanner and streaming views."""
