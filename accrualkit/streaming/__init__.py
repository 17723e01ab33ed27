"""Structured Streaming jobs over landing folders of source files."""
