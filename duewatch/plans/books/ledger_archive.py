"""Year-end close: move settled invoices and their settlements from the live tables to an archive.

Entries are appended to the archive first, and then every archived entry is removed from the live
tables. An interrupted run can therefore be retried safely. Until the retry, the live settlements
table may contain orphaned rows whose invoices have already been removed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.money import TOTAL_TYPE, total
from duewatch.operators.books import account_entries
from duewatch.operators.graph import reachable
from duewatch.operators.joins import lookup_join
from duewatch.operators.metrics import merge_customer_metrics
from duewatch.sources.stored import DatePartitionedTable, SnapshotTable
from duewatch.sources.workspace import materialize, materialize_with_metrics

_MONTH = "month"


class BalanceChangedError(ValueError):
    """Raised when overwriting the live tables would change a customer's balance."""


class LedgerTable:
    """The live table and month-partitioned archive for one entry type."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, key: str, dated: str
    ):
        self.live = SnapshotTable(spark, f"{folder}/live/{name}")
        self._archive = DatePartitionedTable(spark, f"{folder}/archive/{name}", _MONTH)
        self._key, self._dated = key, dated

    def start_with(self, feed: DataFrame) -> None:
        """Initialize the live table from the deduplicated feed, unless it already exists."""
        if not self.live.exists():
            self.live.replace(feed.dropDuplicates([self._key]))

    def archived(self) -> DataFrame:
        """Return the archived entries."""
        return (
            self._archive.read().drop(_MONTH)
            if self._archive.exists()
            else self._none()
        )

    def add_to_archive(self, entries: DataFrame) -> None:
        """Append entries to the archive, skipping those already archived."""
        new_entries = self._unarchived(entries).withColumn(
            _MONTH, F.trunc(self._dated, "month")
        )
        self._archive.append(new_entries.hint("rebalance", _MONTH))

    def remaining(self) -> DataFrame:
        """Return the live entries that aren't in the archive."""
        return self._unarchived(self.live.read())

    def has_leftovers(self) -> bool:
        """Return whether any archived entry is still in the live table."""
        return (
            not self.archived().join(self.live.read(), self._key, "left_semi").isEmpty()
        )

    def _unarchived(self, entries: DataFrame) -> DataFrame:
        return entries.join(self.archived(), self._key, "anti").select(
            self._none().columns
        )

    def _none(self) -> DataFrame:
        return self.live.read().limit(0)


class LedgerStore:
    """The invoice and settlement tables stored under a folder's `live/` and `archive/`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.invoices = LedgerTable(
            spark, folder, "invoices", "invoice_id", "invoice_date"
        )
        self.settlements = LedgerTable(
            spark, folder, "settlements", "settlement_id", "value_date"
        )

    def start_with(self, ledger: DataFrame, settlements: DataFrame) -> None:
        """Initialize the live tables from the two feeds, unless they already exist."""
        self.invoices.start_with(ledger)
        self.settlements.start_with(settlements)

    def close(self, cutoff: date) -> None:
        """Idempotently archive the invoices from `find_archivable_invoices` and their settlements.

        Raises `BalanceChangedError`, leaving the live tables untouched, if a balance would change.
        """
        ledger = self.invoices.live.read()
        settlements = self.settlements.live.read()
        archivable = find_archivable_invoices(ledger, settlements, cutoff)
        ids_to_archive, metrics = materialize_with_metrics(
            archivable, count=F.count("*")
        )
        # Entries after the cutoff are never archived. Skip the scans if there is nothing to archive.
        has_archivable = metrics["count"] > 0
        ledger = ledger.filter(
            _is_null_or_on_or_before("invoice_date", cutoff) & has_archivable
        )
        settlements = settlements.filter(
            _is_null_or_on_or_before("value_date", cutoff) & has_archivable
        )
        self.settlements.add_to_archive(
            lookup_join(settlements, ids_to_archive, ["invoice_id"], "left_semi")
        )
        self.invoices.add_to_archive(
            ledger.join(ids_to_archive, "invoice_id", "left_semi")
        )

        # Archived entries are removed from the live tables, so they must net to 0 per customer.
        archived_entries = account_entries(
            self.invoices.archived(), self.settlements.archived()
        )
        balance_changes = archived_entries.groupBy("customer_id").agg(
            total("amount").alias("change")
        )
        if unbalanced_row := balance_changes.filter(F.col("change") != 0).first():
            raise BalanceChangedError(
                f"the archive doesn't balance for customer {unbalanced_row[0]}"
            )
        # An interrupted run may have already overwritten the live invoices.
        if has_archivable or self.invoices.has_leftovers():
            self.invoices.live.replace(self.invoices.remaining())
        self.settlements.live.replace(self.settlements.remaining())

    def control_totals(self) -> DataFrame:
        """Return row counts, archived amount and live balance per customer ID, including null."""
        tables = {
            "live_invoices": self.invoices.live.read(),
            "archived_invoices": self.invoices.archived(),
            "live_settlements": self.settlements.live.read(),
            "archived_settlements": self.settlements.archived(),
        }
        totals = F.struct(
            F.count("*").alias("entries"), total("amount").alias("amount")
        )
        merged = merge_customer_metrics(
            *(
                df.groupBy("customer_id").agg(totals.alias(name))
                for name, df in tables.items()
            )
        )
        amounts = {name: F.zeroifnull(f"{name}.amount") for name in tables}
        balance = (amounts["live_invoices"] - amounts["live_settlements"]).cast(
            TOTAL_TYPE
        )
        return merged.select(
            "customer_id",
            *(F.zeroifnull(f"{name}.entries").alias(name) for name in tables),
            amounts["archived_invoices"].alias("archived_amount"),
            balance.alias("live_balance"),
        )


def find_archivable_invoices(
    ledger: DataFrame, settlements: DataFrame, cutoff: date
) -> DataFrame:
    """Return the IDs of invoices closed by `cutoff`. Both inputs must be deduplicated.

    An invoice is closed if its own customer's settlements up to the cutoff sum to its amount and it
    has no others. It is excluded while an open invoice replaces it, directly or transitively.
    """
    settlement_totals = settlements.groupBy("invoice_id").agg(
        F.sum("amount").alias("settled"),
        F.max("value_date").alias("last_date"),
        F.min(F.struct("customer_id")).alias("lowest"),
        F.max(F.struct("customer_id")).alias("highest"),
    )
    customer_key = F.struct("customer_id")
    is_closed = (
        (F.greatest("invoice_date", "last_date") <= cutoff)
        & (F.zeroifnull("settled") == F.col("amount"))
        & (
            F.col("settled").isNull()
            | ((F.col("lowest") == customer_key) & (F.col("highest") == customer_key))
        )
    )
    # Keep only invoices that can be archived or can prevent another from being archived.
    is_reissue = F.col("replaces_id").isNotNull()
    invoices = materialize(
        ledger.filter(_is_null_or_on_or_before("invoice_date", cutoff) | is_reissue)
        .join(settlement_totals, "invoice_id", "left")
        .select("invoice_id", "replaces_id", is_closed.alias("closed"))
        .filter(F.col("closed") | is_reissue)
    )
    # Materialize the edges separately because the graph traversal reads them several times.
    edges = materialize(invoices.filter(is_reissue))
    retained_ids = reachable(
        edges.filter(~F.col("closed")).select("replaces_id"), edges.drop("closed")
    )
    closed_ids = invoices.filter("closed").select("invoice_id")
    return closed_ids.join(retained_ids.toDF("invoice_id"), "invoice_id", "anti")


def _is_null_or_on_or_before(dated: str, cutoff: date) -> Column:
    """Return whether the date column `dated` is null or on or before `cutoff`."""
    return F.col(dated).isNull() | (F.col(dated) <= cutoff)
