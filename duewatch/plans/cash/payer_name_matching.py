"""Find candidate debtors for unidentified payments by fuzzy matching on the payer name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.debtors import comparable_name
from duewatch.operators.joins import balanced_join
from duewatch.operators.similarity import trigram_similarity_join
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def match_payer_names(
    settlements: DataFrame, debtors: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match payments with no customer to all similarly named debtors, ignoring case and spaces.

    Each distinct name is compared once, regardless of how many payments or debtors share it.
    """
    unidentified = settlements.filter(F.col("customer_id").isNull())
    payer_name = comparable_name(F.col("payer_name"))
    payer_names = unidentified.select("settlement_id", payer_name.alias("name"))
    debtor_names = debtors.select(
        "customer_id", comparable_name(F.col("customer_name")).alias("name")
    )
    name_pairs = materialize(
        trigram_similarity_join(payer_names, debtor_names, threshold)
    )
    candidates = balanced_join(
        name_pairs, debtor_names.withColumnRenamed("name", "right_name"), ["right_name"]
    )
    payments = payer_names.distinct().withColumnRenamed("name", "left_name")
    matches = balanced_join(materialize(candidates), payments, ["left_name"])
    return matches.select("settlement_id", "customer_id", "similarity")


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Match the unidentified `settlements` to the names in `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    return match_payer_names(inputs.table("settlements"), inputs.table("debtors"))
