"""Structured Streaming jobs over subscriber delivery files."""
