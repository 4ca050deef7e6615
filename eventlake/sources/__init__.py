"""Data sources and sinks: input files, message topics and stored tables."""
