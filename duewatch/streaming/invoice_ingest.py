"""Ingest incoming invoice files, writing each line exactly once to a typed or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.money import total
from duewatch.operators import exports
from duewatch.sources import text_files
from duewatch.sources.stored import BatchTable
from duewatch.streaming.runner import StreamRun, held


def start(run: StreamRun, encoding: str = "utf-8") -> list[StreamingQuery]:
    """Stream text files from the `invoice_export` landing directory."""
    invoice_table = invoices(run)
    quarantine_table = quarantine(run)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        text_files.warn_of_hidden_files(run.spark, landing_dir)
        parsed = exports.parse_invoice_lines(
            text_files.mark_order(batch), run.settings.layout
        )
        pruned = exports.clear_valid_raw_text(parsed)
        offsets = text_files.split_offsets(pruned)
        with held(pruned), held(offsets) as num_splits:
            lines = exports.filter_content_lines(
                text_files.apply_offsets(pruned, offsets, num_splits)
            )
            valid_invoices = exports.valid_lines(lines).select(*exports.INVOICE_COLUMNS)
            invoice_table.append(valid_invoices, batch_id)
            quarantine_table.append(exports.bad_lines(lines, "invoices"), batch_id)

    landing_dir = run.landing_of("invoice_export")
    text_files.warn_of_hidden_files(run.spark, landing_dir)
    raw_lines = text_files.watch_lines(
        run.spark, landing_dir, encoding, run.files_per_batch
    )
    return [run.start(raw_lines.writeStream.foreachBatch(write_batch))]


def invoices(run: StreamRun) -> BatchTable:
    """Return the table of valid, typed invoice lines."""
    return BatchTable(run.spark, run.path_of("invoices"))


def quarantine(run: StreamRun) -> BatchTable:
    """Return the table of bad lines, with their source location and rejection reason."""
    return BatchTable(run.spark, run.path_of("quarantine"))


def result(run: StreamRun) -> DataFrame:
    """Compute per-file control totals from the invoice and quarantine tables."""
    rejected = quarantine(run).read().select("file_name", "reason")
    lines = invoices(run).read().unionByName(rejected, allowMissingColumns=True)
    return lines.groupBy("file_name").agg(
        F.count("amount").alias("valid_lines"),
        F.count("reason").alias("bad_lines"),
        F.count_distinct("customer_id").alias("customers"),
        total("amount").alias("total_amount"),
        F.min("due_date").alias("earliest_due"),
    )
