"""Structured Streaming jobs over message channels and landing folders."""
