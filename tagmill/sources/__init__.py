"""Data sources and sinks: input datasets, tables, topics, archives and scratch storage."""
