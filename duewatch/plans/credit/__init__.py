"""Credit run jobs, from ingesting the invoice and limit exports to writing blocking decisions."""
