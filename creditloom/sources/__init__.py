"""Data sources and sinks: the source model, SQL dumps, databases and published tables."""
