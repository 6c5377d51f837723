"""Jobs that load messages and staged rows into warehouse tables."""
