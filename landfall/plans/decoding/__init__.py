"""Jobs that decode, route and quarantine archived messages."""
