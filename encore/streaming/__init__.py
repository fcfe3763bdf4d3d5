"""Structured Streaming jobs over log files landing in a folder."""
