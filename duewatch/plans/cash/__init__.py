"""Cash application: match unapplied payments to customers and invoices."""
