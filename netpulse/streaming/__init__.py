"""Structured Streaming jobs over counter snapshots."""
