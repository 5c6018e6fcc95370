"""Skew-tolerant window calculations: running totals, lag/lead values and medians.

A window function sorts each group in a single task, which does not scale for hot keys. Those
groups are range-partitioned evenly instead. The window is evaluated within each range, and the
result is combined with partial aggregates from the group's other ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duewatch.operators.skew import find_hot_keys
from duewatch.sources.workspace import materialize, materialize_with_metrics

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class _WindowSpecs:
    keys: Sequence[str]
    order: Sequence[str]

    def whole(self) -> WindowSpec:
        # Use the same ordering as the running frames, so both are evaluated in one pass.
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def so_far(self, with_current: bool, descending: bool = False) -> WindowSpec:
        order = [F.desc(name) if descending else F.asc(name) for name in self.order]
        frame_end = Window.currentRow if with_current else -1
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


class Measure(Protocol):
    """A window calculation that can be evaluated per range partition and then combined."""

    def within(self, rows: _WindowSpecs) -> Column:
        """Return the window expression evaluated within the row's own range."""

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a range whose rows are ordered by `sort_key`."""

    def carried(self, partial_agg: Column, range_windows: _WindowSpecs) -> Column:
        """Return a range's carry-over value, computed from its group's partial aggregates."""

    def combine(self, local: Column, carry: Column) -> Column:
        """Combine the range-local and carry-over values into the result for the whole group."""


@dataclass(frozen=True)
class _Sum:
    value: Column | str
    running: bool

    def within(self, rows: _WindowSpecs) -> Column:
        return F.sum(self.value).over(
            rows.so_far(True) if self.running else rows.whole()
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, partial_agg: Column, range_windows: _WindowSpecs) -> Column:
        return F.sum(partial_agg).over(
            range_windows.so_far(False) if self.running else range_windows.whole()
        )

    def combine(self, local: Column, carry: Column) -> Column:
        if self.running:
            return F.coalesce(local + carry, local, carry)
        return F.coalesce(carry, local)


@dataclass(frozen=True)
class _Max:
    value: Column | str

    def within(self, rows: _WindowSpecs) -> Column:
        return F.max(self.value).over(rows.so_far(True))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carried(self, partial_agg: Column, range_windows: _WindowSpecs) -> Column:
        return F.max(partial_agg).over(range_windows.so_far(False))

    def combine(self, local: Column, carry: Column) -> Column:
        return F.greatest(local, carry)


@dataclass(frozen=True)
class _NearestNonNull:
    value: Column | str
    with_current: bool
    ahead: bool

    def within(self, rows: _WindowSpecs) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            rows.so_far(self.with_current, self.ahead)
        )

    def summary(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.ahead else F.max_by
        return agg_func(self.value, F.when(F.isnotnull(self.value), sort_key))

    def carried(self, partial_agg: Column, range_windows: _WindowSpecs) -> Column:
        return F.last(partial_agg, ignorenulls=True).over(
            range_windows.so_far(False, self.ahead)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


def running_total(value: Column | str) -> Measure:
    """Return the cumulative sum over the group, including the current row."""
    return _Sum(value, running=True)


def running_max(value: Column | str) -> Measure:
    """Return the cumulative maximum over the group, including the current row."""
    return _Max(value)


def row_number() -> Measure:
    """Return the 1-based row number within the group."""
    return running_total(F.lit(1))


def group_total(value: Column | str) -> Measure:
    """Return the sum over the row's whole group."""
    return _Sum(value, running=False)


def group_size() -> Measure:
    """Return the number of rows in the row's group."""
    return group_total(F.lit(1))


def previous_non_null(value: Column | str, with_current: bool = False) -> Measure:
    """Return the last non-null value before the row. Wrap `value` in a struct to include nulls."""
    return _NearestNonNull(value, with_current, ahead=False)


def next_non_null(value: Column | str, with_current: bool = False) -> Measure:
    """Return the first non-null value after the row."""
    return _NearestNonNull(value, with_current, ahead=True)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keys_like: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioning by `keys` and sorting ascending by `order`.

    `order` must be unique within each group. With no keys, the whole table is one group.

    `rows` is materialized to detect hot keys. To avoid that where possible, pass as `keys_like` a
    table that has a similar key distribution and is cheap to scan, which may be `rows` itself.
    """
    if not keys:
        return _scan_ranges(rows, keys, order, measures)
    regular_df, hot_df = _split_off_hot_groups(rows, keys, keys_like)
    windowed = _scan_windows(regular_df, _WindowSpecs(keys, order), measures)
    return (
        windowed
        if hot_df is None
        else windowed.union(_scan_ranges(hot_df, keys, order, measures))
    )


def with_median(
    rows: DataFrame,
    key: str,
    value_column: str,
    tiebreaker: str,
    output_column: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add each group's `size` and, as `output_column`, the exact median of `value_column`.

    `value_column` must be a decimal column, and neither it nor `key` may contain nulls. For
    `keys_like`, see `scan_in_order`.
    """
    rank_measures = {"rank": row_number(), "size": group_size()}
    is_middle = (2 * F.col("rank") - F.col("size")).between(0, 2)
    middle_value = F.when(is_middle, F.col(value_column))
    half = F.lit(0.5).cast("decimal(1,1)")
    windows = _WindowSpecs([key], [value_column, tiebreaker])

    regular_df, hot_df = _split_off_hot_groups(rows, windows.keys, keys_like)
    median = (
        F.min(middle_value).over(windows.whole())
        + F.max(middle_value).over(windows.whole())
    ) * half
    result = (
        _scan_windows(regular_df, windows, rank_measures)
        .withColumn(output_column, median)
        .drop("rank")
    )
    if hot_df is None:
        return result
    ranked = _scan_ranges(
        hot_df.select(key, *windows.order), windows.keys, windows.order, rank_measures
    )
    median = (F.min(value_column) + F.max(value_column)) * half
    medians = (
        ranked.filter(is_middle).groupBy(key, "size").agg(median.alias(output_column))
    )
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    return result.unionByName(hot_df.join(F.broadcast(medians), key))


def _split_off_hot_groups(
    rows: DataFrame, keys: Sequence[str], keys_like: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular and hot-key rows. The latter is None if no key is hot."""
    if keys_like is None:
        rows = keys_like = materialize(rows)
    hot_keys = find_hot_keys(keys_like, keys)
    if not hot_keys:
        return rows, None
    materialized = rows if rows is keys_like else materialize(rows)
    return materialized.filter(~hot_keys.is_hot()), materialized.filter(
        hot_keys.is_hot()
    )


def _scan_windows(
    rows: DataFrame, windows: _WindowSpecs, measures: Mapping[str, Measure]
) -> DataFrame:
    return rows.withColumns(
        {name: measure.within(windows) for name, measure in measures.items()}
    )


def _scan_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute `measures` using range partitioning, for a bounded number of groups of any size."""
    # Materialize so that both consumers below see the same range boundaries.
    ranges = rows.repartitionByRange(*keys, *order).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    ranges, metrics = materialize_with_metrics(
        ranges, count=F.zeroifnull(F.max(_RANGE_COLUMN)) + 1
    )
    row_windows = _WindowSpecs([*keys, _RANGE_COLUMN], order)
    range_windows = _WindowSpecs(keys, [_RANGE_COLUMN])
    one_range_per_task = ranges.repartitionById(metrics["count"], F.col(_RANGE_COLUMN))
    windowed = _scan_windows(one_range_per_task, row_windows, measures)
    if metrics["count"] == 1:
        return windowed.drop(_RANGE_COLUMN)

    partial_aggs = [
        m.summary(F.struct(*order)).alias(name) for name, m in measures.items()
    ]
    carry_columns = [
        m.carried(F.col(name), range_windows).alias(f"_{name}")
        for name, m in measures.items()
    ]
    carry_df = ranges.groupBy(*row_windows.keys).agg(*partial_aggs)
    carry_df = carry_df.select(F.struct(*row_windows.keys).alias("_at"), *carry_columns)
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col("_at")[name]) for name in row_windows.keys)
    )
    combined = [
        m.combine(F.col(name), F.col(f"_{name}"))
        .cast(windowed.schema[name].dataType)
        .alias(name)
        for name, m in measures.items()
    ]
    # Safe to broadcast: the row count is at most the number of groups plus the number of ranges.
    return windowed.join(F.broadcast(carry_df), join_condition, "left").select(
        *rows.columns, *combined
    )
