"""Data-quality checks for the raw sources and published wide table, and document reconciliation."""
