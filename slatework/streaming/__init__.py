"""Structured Streaming jobs over the odds feed."""
