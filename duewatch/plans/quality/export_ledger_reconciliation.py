"""Reconcile the unpaid-invoice export with the ledger before it is used to block customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.fields import field_at
from duewatch.functions.money import total
from duewatch.operators.books import invoice_remainders, filter_posted_as_of
from duewatch.operators.exports import valid_lines
from duewatch.plans.inputs import Inputs


def export_ledger_reconciliation(
    invoice_lines: DataFrame,
    ledger: DataFrame,
    settlements: DataFrame,
    as_of: datetime,
    invoice_id_field: int = 0,
) -> DataFrame:
    """Return one `finding` per invoice where the parsed export differs from the ledger at `as_of`."""
    raw_invoice_id = field_at(F.col("line"), invoice_id_field)
    export_totals = (
        valid_lines(invoice_lines)
        .filter(raw_invoice_id.rlike(r"^[0-9]{1,18}\z"))
        .groupBy(raw_invoice_id.try_cast("bigint").alias("invoice_id"))
        .agg(
            F.count("*").alias("export_lines"),
            total("amount").alias("export_amount"),
            F.min("customer_id").alias("export_customer"),
        )
    )
    ledger_balances = invoice_remainders(
        filter_posted_as_of(ledger, as_of), filter_posted_as_of(settlements, as_of)
    )
    line_count = F.zeroifnull("export_lines")
    remainder = F.col("remainder")
    finding = (
        F.when(remainder.isNull(), "not_in_ledger")
        .when((line_count == 0) & (remainder != 0), "not_in_export")
        .when(line_count > 1, "repeated")
        .when(F.col("export_customer") != F.col("customer_id"), "customer_differs")
        .when(F.col("export_amount") != remainder, "amount_differs")
    )
    comparison = export_totals.join(ledger_balances, "invoice_id", "full").select(
        "invoice_id",
        finding.alias("finding"),
        line_count.alias("export_lines"),
        "export_amount",
        remainder.alias("ledger_amount"),
    )
    return comparison.filter(F.col("finding").isNotNull())


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconcile `invoice_export` with the entries posted as of the reporting time."""
    inputs = Inputs(spark, data_dir, settings)
    return export_ledger_reconciliation(
        inputs.invoice_lines(), *inputs.books(), settings.as_of
    )
