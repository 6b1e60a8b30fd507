"""Structured Streaming jobs that keep detector results current as readings arrive."""
