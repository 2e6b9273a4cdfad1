"""Structured Streaming jobs over feedback payload deliveries."""
