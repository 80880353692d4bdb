"""Data sources and sinks: topics, message formats, data lakes and stored tables."""
