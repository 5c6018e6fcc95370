"""Paginated payment reminders for the mailing system, listing each customer's overdue invoices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE, integer_divide, total
from duewatch.operators.exports import FILE_ORDER
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordered import (
    group_size,
    group_total,
    row_number,
    scan_in_order,
)
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import materialize, make_temp_path

_NOTICE_ITEM_COLUMNS = ("invoice_date", "due_date", "amount")


def dunning_notices(
    invoices: DataFrame, debtors: DataFrame, today: date, page_size: int = 25
) -> DataFrame:
    """Return one row per page, each with at most `page_size` invoices, oldest first."""

    def get_page_number(position_col: str) -> Column:
        return (integer_divide(F.col(position_col) - 1, page_size) + 1).cast("int")

    overdue = invoices.filter((F.col("amount") > 0) & (F.col("due_date") < today))
    overdue = materialize(
        overdue.select("customer_id", *FILE_ORDER, *_NOTICE_ITEM_COLUMNS)
    )
    numbered = scan_in_order(
        overdue,
        ["customer_id"],
        ["due_date", *FILE_ORDER],
        keys_like=overdue,
        place=row_number(),
        last_place=group_size(),
        owed=group_total("amount"),
    )
    sorted_items = F.sort_array(
        F.collect_list(
            F.struct("place", F.struct(*_NOTICE_ITEM_COLUMNS).alias("invoice"))
        )
    )
    pages = numbered.groupBy(
        "customer_id", get_page_number("place").alias("page_no")
    ).agg(
        F.max(get_page_number("last_place")).alias("page_count"),
        sorted_items["invoice"].alias("invoices"),
        total("amount").alias("page_total"),
        F.max("owed").cast(TOTAL_TYPE).alias("notice_total"),
    )
    customer_names = debtors.select("customer_id", "customer_name")
    return lookup_join(
        pages, customer_names, ["customer_id"], keys_like=overdue
    ).select(
        "customer_id",
        "page_no",
        "page_count",
        "customer_name",
        "invoices",
        "page_total",
        "notice_total",
    )


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the notices for `invoice_export` to `output`, one JSON record per page."""
    inputs = Inputs(spark, data_dir, settings)
    output_table = SnapshotTable(
        spark, output or make_temp_path(spark, "notices"), "json"
    )
    output_table.replace(
        dunning_notices(inputs.invoices(), inputs.table("debtors"), settings.today)
    )
    return output_table.read()
