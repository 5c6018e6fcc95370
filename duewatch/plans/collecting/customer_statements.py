"""Account statements: each customer's invoices and settlements in order, with a running balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.books import account_entries
from duewatch.operators.ordered import row_number, running_total, scan_in_order
from duewatch.plans.inputs import Inputs


def customer_statements(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return one numbered row per entry. Invoices sort before settlements on the same date."""
    entries = scan_in_order(
        account_entries(ledger, settlements).drop("posted_at"),
        ["customer_id"],
        ["entry_date", "entry_type", "entry_id"],
        keys_like=ledger.unionByName(settlements, allowMissingColumns=True),
        entry_no=row_number(),
        balance=running_total("amount"),
    )
    balance = F.col("balance").cast(TOTAL_TYPE)
    return entries.select(
        "entry_type",
        "entry_id",
        "customer_id",
        "entry_no",
        "entry_date",
        "amount",
        balance,
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Generate statements from the full ledger and all settlements."""
    return customer_statements(*Inputs(spark, data_dir, settings).books())
