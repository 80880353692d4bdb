"""Warehouse models: staging, SCD Type 2 dimensions, facts and the conversion funnel."""
