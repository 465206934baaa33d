"""Structured Streaming jobs that incrementally update edge, distance and summary tables."""
