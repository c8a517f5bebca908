"""Data sources and sinks: table schemas, readers, text files and stored tables."""
