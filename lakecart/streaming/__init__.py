"""Continuous (Structured Streaming) variants of the loads and monitors."""
