"""Structured Streaming jobs over the report landing log."""
