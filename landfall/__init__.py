"""Ingest a change data capture (CDC) feed into warehouse tables with Spark."""

__version__ = "0.1.0"
