"""Six-month credit value at risk (VaR) under correlated defaults, by segment and overall.

Losses are simulated with Vasicek's one-factor model: a systematic factor shifts every customer's
default probability, and defaults are independent conditional on that factor. Factor values are
evenly spaced quantiles and random draws are seeded by customer ID, so results are reproducible.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import total
from duewatch.operators.books import with_segment
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def compute_credit_value_at_risk(
    report: DataFrame,
    labels: DataFrame,
    debtors: DataFrame,
    correlation: float = 0.12,
    num_scenarios: int = 20_000,
) -> DataFrame:
    """Return exposure, expected loss and 95%/99% loss quantiles per `segment` (null for the total).

    Only customers with a positive balance are included, and loss given default is 100%. Their default
    probability is the smoothed default rate of customers with the same block flag. With the default
    number of scenarios, the quantile level of `loss_99` has a standard error below 0.07 percentage
    points.
    """
    exposures = (
        rename_customer_key(report)
        .filter(F.col("Total_Open") > 0)
        .join(labels, "customer_id", "left")
    )
    balance = F.col("Total_Open").cast("decimal(26,2)").alias("balance")
    exposures = exposures.select("customer_id", "Blocked", "defaulted", balance)
    exposures = materialize(with_segment(exposures, debtors))
    smoothed_rate = (F.count_if(F.col("defaulted") == 1) + 1) / (
        F.count("defaulted") + 2
    )
    default_probs = dict(
        sorted(exposures.groupBy("Blocked").agg(smoothed_rate).collect())
    )
    expected_losses = [
        total("balance", F.col("Blocked") == flag) * default_probs[flag]
        for flag in default_probs
    ]
    segment_totals = exposures.rollup("segment").agg(
        F.count("*").alias("customers"),
        total("balance").cast("double").alias("exposure"),
        sum(expected_losses, F.lit(0.0)).alias("expected_loss"),
    )
    losses = _simulate_losses(exposures, default_probs, correlation, num_scenarios)
    losses = losses.withColumn("part", F.explode(F.array("segment", F.lit(None))))
    # Each `part` has one row per scenario, which bounds the size of the collected list.
    sorted_losses = F.sort_array(F.collect_list("cents"))
    quantiles = (
        losses.groupBy("part", "scenario")
        .agg(F.sum("cents").alias("cents"))
        .groupBy("part")
        .agg(
            *(
                (sorted_losses[num_scenarios * n // 100] / 100).alias(f"loss_{n}")
                for n in (95, 99)
            )
        )
    )
    return segment_totals.join(
        quantiles, F.col("segment").eqNullSafe(F.col("part"))
    ).drop("part")


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Simulate losses for today's report using default rates from `default_labels`."""
    inputs = Inputs(spark, data_dir, settings)
    return compute_credit_value_at_risk(
        inputs.report(), *map(inputs.table, ("default_labels", "debtors"))
    )


def _compute_conditional_default_probabilities(
    default_prob: float, correlation: float, num_scenarios: int
) -> np.ndarray:
    normal = NormalDist()
    idiosyncratic = NormalDist(sigma=math.sqrt(1 - correlation))
    factor_values = (
        normal.inv_cdf((i + 0.5) / num_scenarios) for i in range(num_scenarios)
    )
    threshold = normal.inv_cdf(default_prob)
    return np.array(
        [
            idiosyncratic.cdf(threshold - math.sqrt(correlation) * factor)
            for factor in factor_values
        ]
    )


def _simulate_losses(
    exposures: DataFrame,
    default_probs: Mapping[int, float],
    correlation: float,
    num_scenarios: int,
) -> DataFrame:
    """Simulate per-partition losses by `segment` and `scenario`, in whole `cents` for exact sums."""
    conditional_probs = {
        flag: _compute_conditional_default_probabilities(
            default_probs[flag], correlation, num_scenarios
        )
        for flag in default_probs
    }

    def simulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        customers = (customer for batch in batches for customer in batch.to_pylist())
        for segment, segment_customers in groupby(customers, itemgetter("segment")):
            loss_cents = np.zeros(num_scenarios)
            for customer in segment_customers:
                draws = np.random.default_rng(customer["customer_id"] % 2**64).random(
                    num_scenarios
                )
                loss_cents += (draws < conditional_probs[customer["Blocked"]]) * float(
                    100 * customer["balance"]
                )
            columns = [
                pa.repeat(segment, num_scenarios),
                np.arange(num_scenarios),
                loss_cents,
            ]
            yield pa.record_batch(columns, ["segment", "scenario", "cents"])

    num_partitions = int(
        exposures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = exposures.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("segment")
    return partitioned.mapInArrow(
        simulate_partition, "segment string, scenario long, cents double"
    )
