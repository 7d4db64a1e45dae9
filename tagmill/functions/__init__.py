"""Column-level functions for JSON strings, envelopes, timestamps, numbers and names."""
