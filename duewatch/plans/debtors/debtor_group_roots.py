"""Resolve each debtor's ultimate owner, handling cycles and ownership chains of any depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.graph import resolve_roots
from duewatch.operators.joins import lookup_join
from duewatch.plans.inputs import Inputs


def find_ownership_roots(debtors: DataFrame) -> DataFrame:
    """Return `customer_id`, `root_id`, `depth` and `cyclic` for debtors owned by another debtor."""
    subsidiaries = debtors.filter(F.col("parent_id") != F.col("customer_id"))
    edges = subsidiaries.select("customer_id", "parent_id").toDF("node", "parent")
    valid_edges = lookup_join(
        edges, debtors.select("customer_id").toDF("parent"), ["parent"], "left_semi"
    )
    return resolve_roots(valid_edges).toDF("customer_id", "root_id", "depth", "cyclic")


def with_root(customers: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the columns of `find_ownership_roots`. A customer with no owner is their own root."""
    return (
        customers.join(roots, "customer_id", "left")
        .withColumn("root_id", F.coalesce("root_id", "customer_id"))
        .fillna({"depth": 0, "cyclic": False})
    )


def resolve_debtor_groups(debtors: DataFrame) -> DataFrame:
    """Return each debtor's group root, depth in the hierarchy and group size."""
    roots = find_ownership_roots(debtors)
    members = with_root(debtors.select("customer_id"), roots)
    subsidiary_counts = roots.groupBy("root_id").agg(
        F.count_if(F.col("depth") > 0).alias("owned")
    )
    group_size = (F.zeroifnull("owned") + 1).alias("group_size")
    members_with_counts = lookup_join(
        members, subsidiary_counts, ["root_id"], keys_like=roots
    )
    return members_with_counts.select(*members.columns, group_size)


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Resolve the ownership groups in the `debtors` table."""
    return resolve_debtor_groups(Inputs(spark, data_dir, settings).table("debtors"))
