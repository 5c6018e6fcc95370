"""Credit decisions applied to incoming orders."""
