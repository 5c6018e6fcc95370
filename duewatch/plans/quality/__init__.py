"""Data quality checks for errors that would block the wrong customers."""
