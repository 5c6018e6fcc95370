"""Compute the customer count and balance that each candidate policy would block today."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.credit import arrears_rule, blocks, limit_rule
from duewatch.functions.money import TOTAL_TYPE, total
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize

# Policies are embedded in the query plan as literals, so batch them to limit the plan size.
_POLICIES_PER_PASS = 500
_THRESHOLD_BY_METRIC = {
    "Credit_Limit_Exhaustion": "max_exhaustion",
    "Due_In_Percent_Of_Total": "max_due_share",
    "Oldest_Invoice": "max_age_days",
}


def policy_sweep(
    report: DataFrame, policies: DataFrame, batch_size: int = _POLICIES_PER_PASS
) -> DataFrame:
    """Return one row per policy with block counts by rule and changes relative to the report."""
    candidates = policies.head(batch_size + 1)
    if len(candidates) <= batch_size:
        outcomes = _evaluate_policies(report, candidates)
    else:
        report = materialize(report)
        batches = batched(policies.toLocalIterator(), batch_size)
        outcomes = reduce(
            DataFrame.union,
            (materialize(_evaluate_policies(report, batch)) for batch in batches),
        )
    return policies.select("policy_id").join(outcomes, "policy_id", "left").fillna(0)


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate every policy in `credit_policies` against today's report."""
    inputs = Inputs(spark, data_dir, settings)
    return policy_sweep(inputs.report(), inputs.table("credit_policies"))


def _evaluate_policies(report: DataFrame, policies: Sequence[Row]) -> DataFrame:
    def build_array(field: str, element_type: str = "double") -> Column:
        return (
            F.lit([policy[field] for policy in policies])
            .cast(f"array<{element_type}>")
            .alias(field)
        )

    def count_exceeded_thresholds(metric: str) -> Column:
        thresholds = F.array_distinct(build_array(_THRESHOLD_BY_METRIC[metric]))
        return F.size(F.filter(thresholds, lambda threshold: F.col(metric) > threshold))

    def count_customers(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("customers")))

    # Customers who exceed the same thresholds get the same decision under every policy.
    # Pre-aggregate them so that the policies are evaluated on only a few groups.
    groups = report.groupBy(
        "Blocked", *map(count_exceeded_thresholds, _THRESHOLD_BY_METRIC)
    ).agg(
        *(F.max(metric).alias(metric) for metric in _THRESHOLD_BY_METRIC),
        F.count("*").alias("customers"),
        total(F.col("Total_Open").cast(TOTAL_TYPE)).alias("open"),
    )
    policy_array = F.arrays_zip(
        build_array("policy_id", "bigint"),
        *map(build_array, _THRESHOLD_BY_METRIC.values()),
    )
    policy = F.col("policy")
    was_blocked = F.col("Blocked") == 1
    exploded = groups.withColumn("policy", F.explode(policy_array))
    return exploded.groupBy(policy["policy_id"].alias("policy_id")).agg(
        count_customers(blocks(policy)).alias("blocked_customers"),
        count_customers(limit_rule(policy)).alias("by_limit"),
        count_customers(arrears_rule(policy)).alias("by_arrears"),
        count_customers(blocks(policy) & ~was_blocked).alias("newly_blocked"),
        count_customers(~blocks(policy) & was_blocked).alias("released"),
        total("open", blocks(policy)).cast("double").alias("blocked_open"),
    )
