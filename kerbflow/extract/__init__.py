"""Parse landed HTML and JSON into typed rows."""
