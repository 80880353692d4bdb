"""Data quality checks that gate the warehouse, feed monitors and data loss audits."""
