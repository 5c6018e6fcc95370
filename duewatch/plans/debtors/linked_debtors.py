"""Find debtors linked by shared bank accounts, through whom a customer could bypass a block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.debtors import distinct_valid_accounts
from duewatch.operators.graph import connected_components
from duewatch.operators.joins import lookup_join
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def find_linked_debtors(debtors: DataFrame, report: DataFrame) -> DataFrame:
    """Return each debtor in a network of two or more, with the count of other blocked members."""
    account = F.explode(distinct_valid_accounts(F.col("bank_accounts"))).alias(
        "account"
    )
    holders = debtors.select("customer_id", account)
    # Link each holder to the account's lowest customer ID to connect them without pairwise edges.
    first_holders = holders.groupBy("account").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = lookup_join(holders, first_holders, ["account"], "inner").drop("account")

    members = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "customer_id")
        .join(rename_customer_key(report), "customer_id", "left")
        .select("customer_id", "component", F.zeroifnull("Blocked").alias("blocked"))
    )
    networks = members.groupBy("component").agg(
        F.min("customer_id").alias("network_id"),
        F.count("*").alias("network_size"),
        F.sum("blocked").alias("all_blocked"),
    )
    other_blocked = (F.col("all_blocked") - F.col("blocked")).alias("other_blocked")
    return lookup_join(members, networks, ["component"], "inner").select(
        "customer_id", "network_id", "network_size", "blocked", other_blocked
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the networks in `debtors`, using the blocking decisions from today's report."""
    inputs = Inputs(spark, data_dir, settings)
    return find_linked_debtors(inputs.table("debtors"), inputs.report())
