"""Each collector's highest-priority blocked customers, with their last payment date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.books import is_receipt
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs


def collection_worklist(
    report: DataFrame,
    debtors: DataFrame,
    settlements: DataFrame,
    today: date,
    top_n: int = 25,
) -> DataFrame:
    """Return the `top_n` blocked customers per collector, ranked by amount due."""
    priority_window = Window.partitionBy("collector").orderBy(
        F.desc("Total_Due"), F.desc("Oldest_Invoice"), "customer_id"
    )
    # Spark applies the top-N limit within each task before shuffling by collector.
    top_customers = (
        rename_customer_key(report)
        .filter((F.col("Blocked") == 1) & (F.col("Total_Due") > 0))
        .join(debtors, "customer_id", "left")
        .fillna({"collector": "unassigned"})
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= top_n)
    )
    last_payments = (
        settlements.filter(is_receipt() & (F.col("value_date") <= today))
        .groupBy("customer_id")
        .agg(F.max("value_date").alias("last_payment_date"))
    )
    return top_customers.join(last_payments, "customer_id", "left").select(
        "collector",
        "priority",
        "customer_id",
        "customer_name",
        F.col("Total_Due").alias("total_due"),
        F.col("Oldest_Invoice").alias("oldest_invoice"),
        "last_payment_date",
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build today's worklist of blocked customers for the collectors in `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    debtors = inputs.table("debtors")
    settlements = inputs.table("settlements")
    return collection_worklist(inputs.report(), debtors, settlements, settings.today)
