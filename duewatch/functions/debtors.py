"""Column expressions for customer master data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_unknown(attribute: Column) -> Column:
    """Replace a null attribute with the label `unknown`."""
    return F.coalesce(attribute, F.lit("unknown"))


def comparable_name(name: Column) -> Column:
    """Normalize a name to lowercase without spaces, preserving accents and punctuation."""
    return F.replace(F.lower(name), F.lit(" "))


def distinct_valid_accounts(accounts: Column) -> Column:
    """Deduplicate an array of bank accounts, dropping nulls and empty strings. Never null."""
    valid_accounts = F.filter(accounts, lambda account: account != "")
    return F.coalesce(F.array_distinct(valid_accounts), F.array())
