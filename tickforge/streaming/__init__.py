"""Structured Streaming jobs over the message feed and the CSV landing folder."""
