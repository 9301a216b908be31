"""Structured Streaming jobs over the snapshot tables."""
