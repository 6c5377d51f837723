"""Jobs that detect and repair missing, stale and orphaned data."""
