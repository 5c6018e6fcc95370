"""Bad-debt provision: each aging bucket's write-off probability applied to its current balance."""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.aging import BUCKETS, aging_bucket
from duewatch.functions.dates import month_ends
from duewatch.functions.money import total
from duewatch.operators.past_days import monthly_bucket_transitions
from duewatch.plans.inputs import Inputs

_STATES = (*BUCKETS, "lost", "settled")


def compute_expected_credit_loss(
    ledger: DataFrame, settlements: DataFrame, invoices: DataFrame, today: date
) -> DataFrame:
    """Estimate loss per bucket from a Markov chain fitted to the last year's monthly transitions."""
    absorbing_state = F.when(F.col("mostly_written_off"), "lost").otherwise("settled")
    transitions = monthly_bucket_transitions(ledger, settlements, month_ends(today))
    # Safe to collect: at most five buckets by seven states, regardless of input size.
    transition_counts = transitions.groupBy(
        "from_bucket", F.coalesce("to_bucket", absorbing_state)
    ).count()
    count_matrix = _build_transition_counts(transition_counts.collect())
    loss_probs = compute_loss_probabilities(count_matrix)

    bucket = aging_bucket(F.col("due_date"), F.lit(today))
    bucket_structs = [
        F.struct(
            F.lit(name).alias("bucket"),
            F.lit(int(count_matrix[index].sum())).cast("bigint").alias("moves"),
            F.lit(float(loss_probs[index])).alias("loss_probability"),
            total("amount", bucket == name).alias("exposure"),
        )
        for index, name in enumerate(BUCKETS)
    ]
    return (
        invoices.filter(F.col("amount") > 0)
        .agg(F.array(*bucket_structs).alias("buckets"))
        .select(F.inline("buckets"))
        .withColumn("expected_loss", F.col("exposure") * F.col("loss_probability"))
    )


def compute_loss_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's eventual loss probability from a bucket-by-state transition count matrix."""
    size = len(BUCKETS)
    transition_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    bucket_probs = transition_probs[:, :size]
    direct_loss_probs = transition_probs[:, _STATES.index("lost")]
    # Buckets with no path to a loss may form a closed class, which would make the system singular.
    reachability = np.linalg.matrix_power(
        np.eye(size, dtype=bool) | (bucket_probs > 0), size
    )
    at_risk = reachability @ (direct_loss_probs > 0)
    return np.linalg.solve(
        np.eye(size) - bucket_probs * np.outer(at_risk, at_risk), direct_loss_probs
    ).clip(0, 1)


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the model on the ledger and settlements, and compute the provision for `invoice_export`."""
    inputs = Inputs(spark, data_dir, settings)
    return compute_expected_credit_loss(
        *inputs.books(), inputs.invoices(), settings.today
    )


def _build_transition_counts(transitions: Iterable[tuple[str, str, int]]) -> np.ndarray:
    counts = np.zeros((len(BUCKETS), len(_STATES)), dtype=np.int64)
    for from_state, to_state, count in transitions:
        counts[_STATES.index(from_state), _STATES.index(to_state)] = count
    return counts
