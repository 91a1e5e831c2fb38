"""Structured Streaming jobs over serving requests."""
