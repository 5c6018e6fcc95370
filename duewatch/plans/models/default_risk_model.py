"""Predict each debtor's default probability, a continuous alternative to the blocking rule."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.credit import NO_LIMIT
from duewatch.functions.scaling import clamp, signed_log_scale
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs
from duewatch.plans.models import risk
from duewatch.sources.workspace import materialize


def predict_default_risk(
    debtors: DataFrame,
    labels: DataFrame,
    report: DataFrame,
    ledger: DataFrame,
    settlements: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each debtor's `default_probability` and `split` ('train', 'test' or 'unlabelled').

    Customers whose ID is divisible by 5 are held out from training so that their labels can be
    used to evaluate the model.
    """
    profiles = risk.build_customer_profiles(debtors, ledger, settlements, as_of).filter(
        "is_debtor"
    )
    customers = materialize(
        profiles.join(rename_customer_key(report), "customer_id", "left")
    )
    is_holdout = F.col("customer_id") % 5 == 0
    features = {**risk.build_profile_features(), **_build_report_features()}
    scored = risk.with_default_probability(
        customers, features, labels.filter(~is_holdout)
    )
    is_unlabelled = F.col("defaulted").isNull()
    split = (
        F.when(is_unlabelled, "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    return scored.join(labels, "customer_id", "left").select(
        "customer_id", split.alias("split"), "default_probability"
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train on `default_labels`, today's report, the ledger and settlements; score `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    debtors = inputs.table("debtors")
    labels = inputs.table("default_labels")
    return predict_default_risk(
        debtors, labels, inputs.report(), *inputs.books(), settings.as_of
    )


def _build_report_features() -> dict[str, Column]:
    return {
        "owes_nothing": F.col("Total_Open").isNull(),
        "no_limit": F.col("Credit_Limit") == NO_LIMIT,
        "exhaustion": clamp(F.col("Credit_Limit_Exhaustion"), 0, 3),
        "due_share": clamp(F.col("Due_In_Percent_Of_Total"), 0, 1),
        "months_overdue": signed_log_scale(F.col("Oldest_Invoice") / 30),
    }
