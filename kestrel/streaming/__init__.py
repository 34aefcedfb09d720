"""Structured Streaming sources and running counts."""
