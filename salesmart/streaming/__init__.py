"""Structured Streaming jobs over the arriving sale records."""
