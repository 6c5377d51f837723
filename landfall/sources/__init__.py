"""Readers for message streams, staging areas and Parquet tables."""
