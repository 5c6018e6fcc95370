"""Re-evaluate the blocking rules on stored report rows and flag mismatches with the stored flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, CreditPolicy, Settings
from duewatch.functions.credit import arrears_rule, blocks, limit_rule
from duewatch.plans.inputs import Inputs
from duewatch.sources.report_tables import as_report


def audit_block_flags(
    history: DataFrame, policy: CreditPolicy = CreditPolicy()
) -> DataFrame:
    """Return one row per stored decision, with the triggered rule and the recomputed flag.

    `differs` marks mismatches, which arise when a flag was set manually or under other thresholds.
    """
    by_limit = limit_rule(policy)
    by_arrears = arrears_rule(policy)
    fired_rule = (
        F.when(by_limit & by_arrears, "both")
        .when(by_limit, "limit")
        .when(by_arrears, "arrears")
        .otherwise("none")
    )
    recomputed_flag = blocks(policy).cast("int")
    stored_flag = F.col("Blocked")
    audited = as_report(history).select(
        F.col("KdNr").alias("kdnr"),
        F.col("Import_Date").alias("import_date"),
        fired_rule.alias("fired_rule"),
        recomputed_flag.alias("blocked"),
        stored_flag.alias("stored_blocked"),
        (recomputed_flag != stored_flag).alias("differs"),
    )
    return audited.distinct()


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Audit `report_history` against the thresholds in `settings`."""
    return audit_block_flags(
        Inputs(spark, data_dir, settings).table("report_history"), settings.policy
    )
