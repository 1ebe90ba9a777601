"""Structured Streaming jobs that process claims as they arrive."""
