"""Streaming jobs. Each checkpoints its progress and resumes without losing or duplicating rows."""
