"""Jobs that build snapshots and change history for source rows."""
