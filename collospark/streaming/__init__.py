"""Structured Streaming jobs over the raw corpus as it arrives."""
