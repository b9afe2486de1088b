"""Structured Streaming jobs that keep keyed tables current as extracts land as files."""
