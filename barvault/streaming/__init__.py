"""Structured Streaming: parse payload lines as they arrive."""
