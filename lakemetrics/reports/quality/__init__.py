"""Data quality checks for incoming data and the counts derived from it."""
