"""Recommend credit limits for customers who have no limit or have outgrown theirs.

The required limit is the expected balance plus two standard deviations. It is based on recent
sales, assuming each invoice stays open for the customer's mean payment terms plus their mean delay,
capped by the policy. The recommendation scales this down as the default probability increases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE, round2
from duewatch.functions.scaling import clamp
from duewatch.operators.limits import current_limits
from duewatch.plans.inputs import Inputs
from duewatch.plans.models import risk
from duewatch.sources.workspace import materialize


def recommend_credit_limits(
    debtors: DataFrame,
    limits: DataFrame,
    labels: DataFrame,
    ledger: DataFrame,
    settlements: DataFrame,
    settings: Settings,
    step: int = 500,
    risk_threshold: float = 0.5,
) -> DataFrame:
    """Return a recommendation and supporting metrics for each 'no_limit' or 'outgrown' customer.

    A limit is outgrown when the current or expected balance exceeds it. Negative limits are
    intentional and are skipped. New limits are rounded up to a multiple of `step` and are at least
    one step, since 0 would mean no limit. At or above a default probability of `risk_threshold`, no
    additional credit is granted. Limits are never lowered; `action` is 'set', 'raise' or 'keep'.
    """
    profiles = risk.build_customer_profiles(
        debtors, ledger, settlements, settings.as_of
    )
    customers = materialize(
        profiles.join(current_limits(limits), "customer_id", "left")
    )
    scored = risk.with_default_probability(
        customers, risk.build_profile_features(), labels
    )

    capped_delay = clamp(F.zeroifnull("mean_delay"), 0, settings.policy.max_age_days)
    open_share = (F.zeroifnull("mean_terms") + capped_delay) / risk.RECENT_DAYS
    expected_balance = F.zeroifnull("recent_sales") * open_share
    required_limit = expected_balance + 2 * F.sqrt(
        F.zeroifnull("recent_sales_squared") * open_share
    )
    risk_multiplier = clamp(1 - F.col("default_probability") / risk_threshold, 0, 1)

    limit = F.col("credit_limit")
    balance = (F.zeroifnull("billed") - F.zeroifnull("settled")).cast(TOTAL_TYPE)
    recommended = F.greatest(
        F.ceil(required_limit * risk_multiplier / step) * step,
        F.coalesce(limit, F.lit(step)),
    )
    action = (
        F.when(limit.isNull(), "set")
        .when(recommended > limit, "raise")
        .otherwise("keep")
    )
    is_outgrown = (limit > 0) & ((balance > limit) | (expected_balance > limit))
    return scored.filter(limit.isNull() | is_outgrown).select(
        "customer_id",
        F.when(limit.isNull(), "no_limit").otherwise("outgrown").alias("reason"),
        limit.alias("current_limit"),
        balance.alias("balance"),
        round2(F.zeroifnull("recent_sales") * 30 / risk.RECENT_DAYS).alias(
            "monthly_sales"
        ),
        "mean_delay",
        "default_probability",
        round2(required_limit).alias("needed_limit"),
        recommended.alias("recommended_limit"),
        action.alias("action"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Recommend updates to `limit_export` from the ledger, settlements and `default_labels`."""
    inputs = Inputs(spark, data_dir, settings)
    debtors = inputs.table("debtors")
    labels = inputs.table("default_labels")
    return recommend_credit_limits(
        debtors, inputs.limits(), labels, *inputs.books(), settings
    )
