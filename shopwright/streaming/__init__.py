"""Structured Streaming jobs over a landing folder of order files."""
