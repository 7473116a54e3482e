"""Reports for fleet planners, built from the stored tables and source feeds."""
