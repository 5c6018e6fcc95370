"""Find duplicate debtors by fuzzy name matching. Duplicates split balances and double limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.debtors import comparable_name, distinct_valid_accounts
from duewatch.operators.joins import balanced_join
from duewatch.operators.similarity import edit_distance_self_join
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def find_duplicate_debtors(debtors: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return debtor pairs with names within edit distance `max_edits`, ignoring case and spaces.

    Each distinct name is compared once. Debtor records are joined only to matching name pairs.
    """
    normalized = debtors.select(
        comparable_name(F.col("customer_name")).alias("name"),
        F.struct(
            "customer_id",
            distinct_valid_accounts(F.col("bank_accounts")).alias("accounts"),
        ),
    ).filter(F.col("name") != "")
    exact_matches = normalized.groupBy("name").count().filter(F.col("count") > 1)
    name_pairs = edit_distance_self_join(normalized, max_edits).union(
        exact_matches.select("name", "name", F.lit(0))
    )
    left_matches = balanced_join(
        materialize(name_pairs), normalized.toDF("name_a", "a"), ["name_a"]
    )
    debtor_pairs = balanced_join(
        materialize(left_matches), normalized.toDF("name_b", "b"), ["name_b"]
    )
    id_a = F.col("a.customer_id")
    id_b = F.col("b.customer_id")
    return debtor_pairs.filter((F.col("distance") > 0) | (id_a < id_b)).select(
        F.least(id_a, id_b).alias("customer_id_a"),
        F.greatest(id_a, id_b).alias("customer_id_b"),
        "distance",
        F.arrays_overlap("a.accounts", "b.accounts").alias("shares_account"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Find pairs in the `debtors` table whose names are within edit distance 2."""
    return find_duplicate_debtors(Inputs(spark, data_dir, settings).table("debtors"))
