"""Structured Streaming jobs over arriving log, note and report rows and landed files."""
