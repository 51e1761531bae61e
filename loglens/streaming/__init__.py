"""Structured Streaming jobs over arriving log and text lines, and their per-batch tables."""
