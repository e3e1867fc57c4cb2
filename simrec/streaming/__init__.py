"""Structured Streaming server that answers title requests as they arrive."""
