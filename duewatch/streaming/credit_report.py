"""Update the credit report incrementally as invoice export lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators import exports
from duewatch.operators.limits import current_limits
from duewatch.operators.metrics import aggregate_by_customer
from duewatch.operators.report import build_report_rows
from duewatch.sources.stored import KeyedTable, SnapshotTable
from duewatch.sources.workspace import materialize
from duewatch.streaming.runner import StreamRun, held


def start(run: StreamRun) -> list[StreamingQuery]:
    """Keep per-customer totals in state and re-evaluate the customers in each micro-batch."""
    settings = run.settings
    report = _get_report_table(run)
    bad_lines = _get_bad_lines_table(run)
    limits = materialize(current_limits(run.inputs.limits()))
    lines = exports.filter_content_lines(run.feed("invoice_export"))
    parsed = exports.parse_invoice_lines(lines, settings.layout)
    totals = aggregate_by_customer(
        parsed, settings.today, F.count("defect").alias("bad_lines")
    )

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        positions = updates.dropna(subset=["customer_id"]).join(
            limits, "customer_id", "left"
        )
        decisions = build_report_rows(
            positions, timestamp_ntz_literal(settings.as_of), settings.policy
        )
        # The row with a null customer_id holds the cumulative count of bad lines.
        bad_line_counts = updates.filter(F.col("customer_id").isNull()).select(
            "bad_lines"
        )
        with held(updates):
            report.merge(decisions)
            if count_row := bad_line_counts.first():
                exports.log_bad_lines("invoice", count_row.bad_lines)
                bad_lines.replace(bad_line_counts)

    return [run.store_batches(totals, "update", write_batch)]


def result(run: StreamRun) -> DataFrame:
    """Return the report for all lines processed so far."""
    return _get_report_table(run).read()


def count_bad_lines(run: StreamRun) -> int:
    """Return the number of bad lines seen so far."""
    table = _get_bad_lines_table(run)
    return table.read().first().bad_lines if table.exists() else 0


def _get_report_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.path_of("report"), ["KdNr"])


def _get_bad_lines_table(run: StreamRun) -> SnapshotTable:
    return SnapshotTable(run.spark, run.path_of("bad_lines"))
