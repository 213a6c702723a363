"""Structured Streaming jobs over feed files landing in a folder."""
