"""Jobs that compute each credit report metric as a separate table."""
