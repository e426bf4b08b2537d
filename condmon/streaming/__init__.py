"""Structured Streaming jobs over captured work order changes."""
