"""Batch jobs that load staged files into tables."""
