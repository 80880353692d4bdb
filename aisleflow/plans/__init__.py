"""Multi-step jobs: payload ingestion, the quality-gated refresh and lake maintenance."""
