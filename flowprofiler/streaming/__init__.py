"""Structured Streaming jobs over arriving flow files."""
