"""Publish today's report only if its metric distributions have not drifted from recent runs.

An export can be well-formed but wrong (e.g. amounts in cents), which would block customers in
bulk. Each metric is compared with a baseline using the population stability index (PSI).
"""

import math
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import integer_divide
from duewatch.operators.ordered import group_total, running_total, scan_in_order
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import materialize, make_temp_path

METRIC_COLUMNS = (
    "total_open",
    "total_due",
    "due_in_percent_of_total",
    "oldest_invoice",
    "credit_limit_exhaustion",
)


def get_recent_metrics(
    history: DataFrame, today: date, lookback_days: int = 28
) -> DataFrame:
    """Return each customer's latest metrics from the `lookback_days` before `today`."""
    recent_history = history.filter(
        F.datediff(F.lit(today), "import_date").between(1, lookback_days)
    )
    latest_values = [
        F.max_by(name, "import_date").alias(name) for name in METRIC_COLUMNS
    ]
    return recent_history.groupBy("kdnr").agg(*latest_values)


def compute_metric_drift(report: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the number of `bins` and the population stability index `psi` per metric (`figure`).

    Bin edges are the baseline's exact deciles, with a separate bin for nulls. Add-one smoothing
    is applied to both distributions so that the PSI stays finite when a bin is empty.
    """
    baseline_counts = materialize(_count_metric_values(baseline))
    edges = _compute_deciles(baseline_counts)
    baseline_hist = _count_by_bin(baseline_counts, edges)
    report_hist = _count_by_bin(_count_metric_values(report), edges)
    rows = []
    for metric in METRIC_COLUMNS:
        bins = [None, *range(len(edges[metric]) + 1)]
        expected, actual = (
            _normalize_counts([hist[metric, bin_id] + 1 for bin_id in bins])
            for hist in (baseline_hist, report_hist)
        )
        rows.append(
            (
                metric,
                len(bins),
                sum((p - q) * math.log(p / q) for p, q in zip(expected, actual)),
            )
        )
    return report.sparkSession.createDataFrame(
        rows, "figure string, bins int, psi double"
    )


def publish_if_stable(
    report: DataFrame, baseline: DataFrame, output: str, max_psi: float = 0.25
) -> DataFrame:
    """Overwrite the `published` table in `output` with the report unless a metric has drifted.

    The report is first staged in `candidate`, where it is kept for review, and the result of
    `compute_metric_drift` is written to `checks`. Returns `checks` with the target's final row
    count as `rows_published`. If the baseline is empty, the report is always published.
    """
    candidate, checks, target = (
        SnapshotTable(report.sparkSession, f"{output}/{name}")
        for name in ("candidate", "checks", "published")
    )
    candidate.replace(report)
    checks.replace(compute_metric_drift(candidate.read(), baseline).coalesce(1))
    if checks.read().filter(F.col("psi") > max_psi).isEmpty() or baseline.isEmpty():
        target.replace(candidate.read())
    rows_published = target.read().count() if target.exists() else 0
    return checks.read().withColumn(
        "rows_published", F.lit(rows_published).cast("bigint")
    )


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the report unless it has drifted from the last four weeks of `report_history`."""
    inputs = Inputs(spark, data_dir, settings)
    baseline = get_recent_metrics(inputs.table("report_history"), settings.today)
    return publish_if_stable(
        inputs.report(), baseline, output or make_temp_path(spark, "checked-report")
    )


def _count_metric_values(df: DataFrame) -> DataFrame:
    metric_cols = [F.col(name).cast("double").alias(name) for name in METRIC_COLUMNS]
    return (
        df.unpivot([], metric_cols, "figure", "value")
        .groupBy("figure", "value")
        .count()
    )


def _compute_deciles(counts: DataFrame) -> dict[str, list[float]]:
    measures = {"up_to": running_total("count"), "all": group_total("count")}
    ranked = scan_in_order(counts.dropna(), ["figure"], ["value"], counts, **measures)
    decile_ranks = F.array(
        *(integer_divide(decile * F.col("all") + 9, 10) for decile in range(1, 10))
    )
    min_rank = F.col("up_to") - F.col("count") + 1
    max_rank = F.col("up_to")
    decile_rows = ranked.filter(
        F.exists(decile_ranks, lambda rank: rank.between(min_rank, max_rank))
    ).collect()
    return {
        metric: [row.value for row in decile_rows if row.figure == metric]
        for metric in METRIC_COLUMNS
    }


def _count_by_bin(counts: DataFrame, edges: dict[str, list[float]]) -> Counter:
    metric_edges = F.coalesce(
        *(
            F.when(F.col("figure") == name, F.lit(edges[name]).cast("array<double>"))
            for name in edges
        )
    )
    bin_expr = F.size(F.filter(metric_edges, lambda edge: edge < F.col("value")))
    binned = counts.withColumn("bin", F.when(F.col("value").isNotNull(), bin_expr))
    bin_counts = binned.groupBy("figure", "bin").agg(F.sum("count")).collect()
    return Counter({(metric, bin_id): count for metric, bin_id, count in bin_counts})


def _normalize_counts(counts: list[int]) -> list[float]:
    return [count / sum(counts) for count in counts]
