"""Data sources and sinks: input tables, text files, streams and stored results."""
