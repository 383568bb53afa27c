"""Structured Streaming jobs for transaction ingestion, alert detection and monitoring."""
