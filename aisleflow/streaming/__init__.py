"""Structured Streaming jobs for event ingestion and live views."""
