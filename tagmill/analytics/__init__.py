"""Reports and time-series analyses over traffic, stored facts, tags and assets."""
