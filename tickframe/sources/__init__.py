"""Data sources and sinks: landing zone readers, source parsers and lake tables."""
