"""Jobs that load and update credit limits and check for limit breaches."""
