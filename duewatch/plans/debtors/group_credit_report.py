"""Apply the blocking rule to corporate groups, consolidating the debts of their subsidiaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, CreditPolicy, Settings
from duewatch.functions.credit import NO_LIMIT, blocks
from duewatch.operators.limits import current_limits, null_if_zero_limit
from duewatch.operators.metrics import aggregate_by_customer
from duewatch.operators.report import with_report_metrics
from duewatch.plans.debtors.debtor_group_roots import find_ownership_roots, with_root
from duewatch.plans.inputs import Inputs


def group_credit_report(
    invoices: DataFrame,
    limits: DataFrame,
    debtors: DataFrame,
    today: date,
    policy: CreditPolicy = CreditPolicy(),
) -> DataFrame:
    """Return metrics and the blocking decision per invoiced group, summing all members' limits."""
    positions = aggregate_by_customer(invoices, today).join(
        current_limits(limits), "customer_id", "full"
    )
    members = with_root(
        with_report_metrics(positions, F.lit(today)), find_ownership_roots(debtors)
    )
    is_invoiced = F.col("open_sum").isNotNull()
    groups = members.groupBy("root_id").agg(
        F.count_if(is_invoiced).alias("invoiced_members"),
        F.count_if(is_invoiced & blocks(policy)).alias("blocked_members"),
        F.sum("open_sum").alias("open_sum"),
        F.sum("due_sum").alias("due_sum"),
        F.min("first_due").alias("first_due"),
        null_if_zero_limit(F.sum(F.col("credit_limit").cast("decimal(19,0)"))).alias(
            "credit_limit"
        ),
    )
    return with_report_metrics(
        groups.filter(F.col("invoiced_members") > 0), F.lit(today)
    ).select(
        "root_id",
        "invoiced_members",
        "blocked_members",
        F.col("Total_Open").alias("total_open"),
        F.col("Total_Due").alias("total_due"),
        F.col("Due_In_Percent_Of_Total").alias("due_share"),
        F.col("Oldest_Invoice").alias("oldest_invoice"),
        F.coalesce("credit_limit", F.lit(NO_LIMIT))
        .cast("bigint")
        .alias("credit_limit"),
        F.col("Credit_Limit_Exhaustion").alias("exhaustion"),
        blocks(policy).cast("int").alias("blocked"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate both export tables by the ownership groups in `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    return group_credit_report(
        inputs.invoices(),
        inputs.limits(),
        inputs.table("debtors"),
        settings.today,
        settings.policy,
    )
