"""Data quality checks for the declared constraints."""
