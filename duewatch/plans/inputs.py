"""Load job inputs from a warehouse directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators import exports
from duewatch.operators.report import credit_report
from duewatch.sources.warehouse import read_table


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over the tables in `data_dir`."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def books(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw invoice ledger and settlements tables."""
        return self.table("invoice_ledger"), self.table("settlements")

    def invoice_lines(self) -> DataFrame:
        """Return the parsed lines of the invoice export, including invalid ones."""
        lines = exports.filter_content_lines(self.table("invoice_export"))
        return exports.parse_invoice_lines(lines, self.settings.layout)

    def limit_lines(self) -> DataFrame:
        """Return the parsed lines of the limit export, including invalid ones."""
        return exports.parse_limit_lines(
            exports.filter_content_lines(self.table("limit_export"))
        )

    def invoices(self) -> DataFrame:
        """Return the unpaid invoices and credit notes with typed columns."""
        return exports.clean_invoices(
            self.table("invoice_export"), self.settings.layout
        )

    def limits(self) -> DataFrame:
        """Return the valid lines of the limit export with typed columns."""
        return exports.clean_credit_limits(self.table("limit_export"))

    def report(self) -> DataFrame:
        """Build the credit report as of the reporting time."""
        settings = self.settings
        return credit_report(
            self.invoices(), self.limits(), settings.as_of, settings.policy
        )
