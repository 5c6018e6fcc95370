"""Balances and payment behaviour over time, computed from the ledger and settlements."""
