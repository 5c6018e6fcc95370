"""Collections: customer worklists, amounts to collect, statements and dunning notices."""
