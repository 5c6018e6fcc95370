"""Aggregate the credit report by country and segment, with all subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.debtors import or_unknown
from duewatch.functions.money import TOTAL_TYPE, ratio, total
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs


def portfolio_rollup(report: DataFrame, debtors: DataFrame) -> DataFrame:
    """Aggregate customer counts, block counts and balances by `country` and `segment`.

    A null in either column marks a total over that dimension.
    """
    country = or_unknown(F.upper(F.trim("country"))).alias("country")
    segment = or_unknown(F.col("segment")).alias("segment")
    balance = F.col("Total_Open").cast(TOTAL_TYPE)
    is_blocked = F.col("Blocked") == 1
    customers = rename_customer_key(report).join(debtors, "customer_id", "left")
    base_totals = customers.groupBy(country, segment).agg(
        F.count("*").alias("customers"),
        F.count_if(is_blocked).alias("blocked_customers"),
        total(balance).alias("total_open"),
        total(F.col("Total_Due").cast(TOTAL_TYPE)).alias("total_due"),
        total(balance, is_blocked).alias("blocked_open"),
    )
    sum_exprs = [
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("customers", "blocked_customers")
        ),
        *(
            total(name).alias(name)
            for name in ("total_open", "total_due", "blocked_open")
        ),
    ]
    # A cube replicates its input for every grouping set, so run it on pre-aggregated rows. It
    # emits no grand total for empty input, so union in a row of zeros.
    zero_row = base_totals.limit(0).agg(*sum_exprs)
    cube_totals = (
        base_totals.cube("country", "segment")
        .agg(*sum_exprs)
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("country", "segment")
        .agg(*sum_exprs)
    )
    return cube_totals.withColumn("due_share", ratio("total_due", "total_open"))


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate today's report by the attributes in `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    return portfolio_rollup(inputs.report(), inputs.table("debtors"))
