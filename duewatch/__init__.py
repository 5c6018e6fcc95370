"""Accounts-receivable credit control on Apache Spark."""

from duewatch.config import CreditPolicy, ExportLayout, Settings

__all__ = ["CreditPolicy", "ExportLayout", "Settings"]
