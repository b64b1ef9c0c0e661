"""Data sources and sinks. All paths are supplied by the caller."""
