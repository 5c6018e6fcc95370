"""Rank customers by unpaid balance to measure concentration risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE, ratio, total
from duewatch.operators.ordered import (
    group_total,
    row_number,
    running_total,
    scan_in_order,
)
from duewatch.plans.inputs import Inputs


def exposure_concentration(
    invoices: DataFrame, class_a_percent: int = 80, class_b_percent: int = 95
) -> DataFrame:
    """Return the rank, cumulative share and ABC class of each customer with a positive balance."""
    balances = (
        invoices.groupBy("customer_id")
        .agg(total("amount").alias("balance"))
        .filter(F.col("balance") > 0)
        .withColumn("largest_first", -F.col("balance"))
    )
    ranked = scan_in_order(
        balances,
        [],
        ["largest_first", "customer_id"],
        balance_rank=row_number(),
        so_far=running_total("balance"),
        overall=group_total("balance"),
    )
    scaled_preceding_total = (F.col("so_far") - F.col("balance")).cast(TOTAL_TYPE) * 100
    grand_total = F.col("overall").cast(TOTAL_TYPE)
    abc_class = (
        F.when(scaled_preceding_total < grand_total * class_a_percent, "A")
        .when(scaled_preceding_total < grand_total * class_b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "balance",
        "balance_rank",
        ratio("so_far", "overall").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank the balances in `invoice_export`."""
    return exposure_concentration(Inputs(spark, data_dir, settings).invoices())
