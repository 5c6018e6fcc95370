"""Input table schemas and readers. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.landing import build_file_stream_reader

_EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "invoice_export": _EXPORT_LINES_SCHEMA,
    "limit_export": _EXPORT_LINES_SCHEMA,
    "report_history": (
        "kdnr bigint, due_in_percent_of_total double, oldest_invoice int, "
        "credit_limit_exhaustion double, credit_limit bigint, total_open double, "
        "total_due double, import_date timestamp_ntz, blocked int"
    ),
    "invoice_ledger": (
        "invoice_id bigint, customer_id bigint, invoice_date date, due_date date, "
        "amount decimal(18,4), replaces_id bigint, memo string, posted_at timestamp_ntz"
    ),
    "settlements": (
        "settlement_id bigint, customer_id bigint, invoice_id bigint, kind string, "
        "value_date date, amount decimal(18,4), payer_name string, remittance string, "
        "posted_at timestamp_ntz"
    ),
    "order_requests": (
        "order_id bigint, customer_id bigint, amount decimal(18,4), placed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "limit_changes": (
        "change_id bigint, customer_id bigint, credit_limit bigint, effective_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "debtors": (
        "customer_id bigint, customer_name string, parent_id bigint, country string, "
        "segment string, collector string, opened_on date, bank_accounts array<string>"
    ),
    "default_labels": "customer_id bigint, defaulted int",
    "credit_policies": (
        "policy_id bigint, max_exhaustion double, max_due_share double, max_age_days int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream `table` from Parquet files that arrive in `path` or its subdirectories."""
    reader = build_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(SCHEMAS[table]).parquet(path)
