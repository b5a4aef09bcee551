"""Structured Streaming jobs over readings that arrive over time."""
