"""Roll rates: how unpaid invoices move between aging buckets from one month end to the next."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import month_ends
from duewatch.functions.money import ratio, total
from duewatch.operators.past_days import monthly_bucket_transitions
from duewatch.plans.inputs import Inputs


def aging_roll_rates(
    ledger: DataFrame, settlements: DataFrame, today: date
) -> DataFrame:
    """Compute monthly roll rates for the past year.

    A roll rate is the share of a bucket's amount that moved to a given bucket or was closed.
    """
    from_bucket_window = Window.partitionBy("month_end", "from_bucket")
    return (
        monthly_bucket_transitions(ledger, settlements, month_ends(today))
        .fillna({"to_bucket": "closed"})
        .groupBy("month_end", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("invoices"), total("remainder").alias("amount"))
        .withColumn(
            "roll_rate", ratio("amount", F.sum("amount").over(from_bucket_window))
        )
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute roll rates over the twelve month ends up to the reporting date."""
    return aging_roll_rates(*Inputs(spark, data_dir, settings).books(), settings.today)
