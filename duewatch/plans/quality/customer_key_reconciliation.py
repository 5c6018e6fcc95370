"""Reconcile customer IDs across invoicing, the limit system and the customer master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.metrics import merge_customer_metrics
from duewatch.plans.inputs import Inputs


def customer_key_reconciliation(
    invoices: DataFrame, limits: DataFrame, debtors: DataFrame
) -> DataFrame:
    """Return IDs missing from at least one source, with balance and most frequent invoice name."""
    name = F.col("customer_name")
    most_frequent = F.min(F.when(name != "", F.struct(-F.col("lines"), name)))
    invoice_totals = (
        invoices.groupBy("customer_id", name)
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .groupBy("customer_id")
        .agg(
            F.sum("lines").alias("invoice_lines"),
            F.sum("amount").alias("open_amount"),
            most_frequent["customer_name"].alias("export_name"),
        )
    )
    limit_counts = limits.groupBy("customer_id").agg(F.count("*").alias("limit_lines"))
    debtor_keys = debtors.select("customer_id", F.lit(True).alias("in_debtors"))
    customers = merge_customer_metrics(
        invoice_totals, limit_counts, debtor_keys
    ).select(
        "customer_id",
        F.zeroifnull("invoice_lines").alias("invoice_lines"),
        F.zeroifnull("limit_lines").alias("limit_lines"),
        F.col("in_debtors").isNotNull().alias("in_debtors"),
        F.zeroifnull("open_amount").cast(TOTAL_TYPE).alias("open_amount"),
        "export_name",
    )
    return customers.filter(
        (F.least("invoice_lines", "limit_lines") == 0) | ~F.col("in_debtors")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconcile customer IDs across both export tables and `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    return customer_key_reconciliation(
        inputs.invoices(), inputs.limits(), inputs.table("debtors")
    )
