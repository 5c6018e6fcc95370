"""Trace reissued invoices to their originals to find debts whose age is understated by redating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.graph import resolve_roots
from duewatch.operators.joins import lookup_join
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def reissue_chain_age(ledger: DataFrame) -> DataFrame:
    """Return each chain's latest invoice with its original and the due date shift (`days_gained`).

    An invoice can only replace one that is in the ledger and has a lower ID. The full ledger is
    joined once; chain traversal then uses only the reissued invoices.
    """
    candidates = ledger.filter(F.col("replaces_id") < F.col("invoice_id"))
    reissued = materialize(
        lookup_join(
            deduplicate_by_key(
                candidates,
                "invoice_id",
                "replaces_id",
                "customer_id",
                "amount",
                "due_date",
            ),
            deduplicate_by_key(ledger, "invoice_id", "due_date").toDF(
                "replaces_id", "replaced_due_date"
            ),
            ["replaces_id"],
            "inner",
            keys_like=candidates,
        )
    )
    replaced = deduplicate_by_key(reissued, "replaces_id", "replaced_due_date")
    chains = resolve_roots(
        reissued.select("invoice_id", "replaces_id").toDF("node", "parent")
    )
    chains = chains.select("node", "root", "depth").toDF(
        "invoice_id", "original_id", "reissues"
    )
    with_original_date = lookup_join(
        chains, replaced.toDF("original_id", "original_due_date"), ["original_id"]
    )
    superseded_ids = replaced.select(F.col("replaces_id").alias("invoice_id"))
    return (
        reissued.join(superseded_ids, "invoice_id", "anti")
        .join(with_original_date, "invoice_id")
        .select(
            "invoice_id",
            "customer_id",
            "amount",
            "original_id",
            "reissues",
            "original_due_date",
            F.datediff("due_date", "original_due_date").alias("days_gained"),
        )
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Trace every chain of reissues in the ledger."""
    return reissue_chain_age(Inputs(spark, data_dir, settings).table("invoice_ledger"))
