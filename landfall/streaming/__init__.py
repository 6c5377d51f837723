"""Structured Streaming jobs that process CDC messages."""
