"""Jobs that maintain and audit the offset ledger."""
