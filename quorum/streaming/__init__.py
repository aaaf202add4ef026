"""Structured Streaming jobs over the page log."""
