"""Aging report: each customer's unpaid balance, bucketed by days past due."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.aging import BUCKETS, aging_bucket
from duewatch.functions.money import total
from duewatch.plans.inputs import Inputs


def aging_buckets(invoices: DataFrame, today: date) -> DataFrame:
    """Split each customer's `total_open` into one column per bucket and one for credit notes."""
    bucket = F.when(F.col("amount") > 0, aging_bucket(F.col("due_date"), F.lit(today)))
    columns = {name: name if name == "not_due" else f"due_{name}" for name in BUCKETS}
    by_customer = invoices.withColumn("bucket", bucket).groupBy("customer_id")
    return by_customer.agg(
        F.count("*").alias("invoice_lines"),
        *(
            total("amount", F.col("bucket") == name).alias(columns[name])
            for name in BUCKETS
        ),
        total("amount", F.col("amount") < 0).alias("credit_notes"),
        total("amount").alias("total_open"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the aging report from `invoice_export` as of the reporting date."""
    return aging_buckets(Inputs(spark, data_dir, settings).invoices(), settings.today)
