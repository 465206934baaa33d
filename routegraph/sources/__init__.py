"""Readers and writers for edge lists, reports and stored tables."""
