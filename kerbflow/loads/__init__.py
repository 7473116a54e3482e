"""Jobs that load landed data into the five warehouse tables."""
