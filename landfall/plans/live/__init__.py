"""Streaming jobs that incrementally maintain derived tables."""
