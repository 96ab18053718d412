"""Structured Streaming jobs over arriving export files."""
