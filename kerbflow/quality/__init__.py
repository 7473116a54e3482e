"""Data quality checks and repairs for stored tables and feeds."""
