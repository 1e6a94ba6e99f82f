"""Data sources and sinks: declared schemas, raw inputs and published tables."""
