"""PySpark streaming ingestion, a warehouse with quality gates, and analytics for e-commerce events."""
