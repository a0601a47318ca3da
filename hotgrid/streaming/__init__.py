"""Structured Streaming jobs over arriving trip-line files."""
