"""Jobs that merge changes into warehouse tables."""
