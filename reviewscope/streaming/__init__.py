"""Structured Streaming jobs that keep review results current as reviews arrive."""
