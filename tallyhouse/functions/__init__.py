"""Column expressions for parsing JSON, CSV, numbers and timestamps from untrusted text."""
