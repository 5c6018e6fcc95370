"""Reporting date helpers and literals that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Return an `array<date>` literal."""
    return F.array(*map(F.lit, dates)).cast("array<date>")


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of each month, from the month of `start` through the month of `end`."""
    return F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
    )


def month_ends(as_of_date: date, months: int = 12) -> list[date]:
    """Return the last `months` month-end dates on or before `as_of_date`, oldest first."""
    end_dates = []
    boundary = as_of_date + timedelta(days=1)
    for _ in range(months):
        boundary = boundary.replace(day=1) - timedelta(days=1)
        end_dates.append(boundary)
    return end_dates[::-1]
