"""Backtest how well each candidate threshold on each credit metric predicts later defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import ratio
from duewatch.operators.ordered import group_total, running_total, scan_in_order
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs

_METRIC_COLUMNS = {
    "exhaustion": "Credit_Limit_Exhaustion",
    "due_share": "Due_In_Percent_Of_Total",
    "oldest_invoice": "Oldest_Invoice",
}


def threshold_backtest(report: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled customers above each observed metric value, with hit rate and recall."""
    metrics = [
        F.col(column).cast("double").alias(name)
        for name, column in _METRIC_COLUMNS.items()
    ]
    value_counts = (
        rename_customer_key(report)
        .join(labels, "customer_id")
        .select("defaulted", *metrics)
        .unpivot("defaulted", list(_METRIC_COLUMNS), "figure", "threshold")
        .groupBy("figure", "threshold")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("defaulted") == 1).alias("bad"),
        )
    )
    # Null metrics sort first, so they count towards total defaulters but are never flagged.
    cumulative_counts = scan_in_order(
        value_counts,
        ["figure"],
        ["threshold"],
        passed=running_total("customers"),
        missed=running_total("bad"),
        everyone=group_total("customers"),
        defaulters=group_total("bad"),
    )
    flagged = F.col("everyone") - F.col("passed")
    true_positives = F.col("defaulters") - F.col("missed")
    return cumulative_counts.filter(F.col("threshold").isNotNull()).select(
        "figure",
        "threshold",
        flagged.alias("flagged"),
        true_positives.alias("defaulters_flagged"),
        ratio(true_positives, flagged).alias("hit_rate"),
        ratio(true_positives, "defaulters").alias("recall"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest today's report against `default_labels`."""
    inputs = Inputs(spark, data_dir, settings)
    return threshold_backtest(inputs.report(), inputs.table("default_labels"))
