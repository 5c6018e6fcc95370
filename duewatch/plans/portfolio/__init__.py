"""Portfolio-level receivables reports for management and auditors."""
