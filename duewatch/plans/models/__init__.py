"""Predictive models trained on ledger and settlement data."""
