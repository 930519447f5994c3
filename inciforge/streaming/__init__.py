"""Structured Streaming jobs that keep catalogue offers, the lookup cache and descriptors current."""
