"""Jobs that manage source table schemas."""
