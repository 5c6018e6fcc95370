"""Credit metrics and blocking rules shared across jobs.

Metrics are computed from a *position*: the `open_sum`, `due_sum` and `first_due` columns from
`position_aggregates`, plus a `credit_limit` that is null for customers without a limit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.config import CreditPolicy
from duewatch.functions.money import AMOUNT_TYPE, ratio, round2

# Sentinel reported as both the limit and its utilization for customers without a credit limit.
NO_LIMIT = -10


def due_amount(as_of_date: Column) -> Column:
    """Return the invoice amount if due by `as_of_date`, else 0. Credit notes are never due."""
    is_due = (F.col("amount") > 0) & (F.col("due_date") <= as_of_date)
    return F.when(is_due, F.col("amount")).otherwise(F.lit(0).cast(AMOUNT_TYPE))


def position_aggregates(as_of_date: Column) -> list[Column]:
    """Return the invoice aggregates for a position. All support map-side partial aggregation."""
    return [
        F.sum("amount").alias("open_sum"),
        F.sum(due_amount(as_of_date)).alias("due_sum"),
        F.min(F.when(F.col("amount") > 0, F.col("due_date"))).alias("first_due"),
    ]


def invoice_metrics(as_of_date: Column) -> dict[str, Column]:
    """Return the four metrics that need no credit limit, keyed by report column name."""
    return {
        "Total_Open": round2("open_sum"),
        "Total_Due": round2("due_sum"),
        "Due_In_Percent_Of_Total": round2(ratio("due_sum", "open_sum")),
        "Oldest_Invoice": F.greatest(F.datediff(as_of_date, "first_due"), F.lit(0)),
    }


def exhaustion(total_open: Column, credit_limit: Column) -> Column:
    """Return credit utilization: the rounded balance divided by the limit, rounded again."""
    return F.coalesce(round2(ratio(total_open, credit_limit)), F.lit(float(NO_LIMIT)))


def limit_rule(policy: CreditPolicy | Column) -> Column:
    """Check whether a report row exceeds the credit utilization threshold.

    In all blocking rules, `policy` may be a struct column with the fields of a `CreditPolicy`.
    """
    return F.col("Credit_Limit_Exhaustion") > policy.max_exhaustion


def arrears_rule(policy: CreditPolicy | Column) -> Column:
    """Check whether a report row exceeds both the age and due-share thresholds. Never null."""
    exceeds_age = F.col("Oldest_Invoice") > policy.max_age_days
    exceeds_due_share = F.col("Due_In_Percent_Of_Total") > policy.max_due_share
    return F.coalesce(exceeds_age & exceeds_due_share, F.lit(False))


def blocks(policy: CreditPolicy | Column) -> Column:
    """Check whether a report row triggers either blocking rule."""
    return limit_rule(policy) | arrears_rule(policy)


def max_allowed_balance(credit_limit: Column, policy: CreditPolicy) -> Column:
    """Return the maximum balance the policy allows for a credit limit, as an exact decimal."""
    return credit_limit * F.lit(Decimal(str(policy.max_exhaustion)))
