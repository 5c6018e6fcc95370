"""Helpers for at-least-once feeds, where rows with the same ID are exact duplicates."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyarrow import RecordBatch, Table
from pyspark.sql import Column, DataFrame

# A task flushes its partial sums once it has buffered more than this many.
_MAX_BUFFERED_SUMS = 30_000


def deduplicate_by_key(feed: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Return one row per `key` with the given columns, from a batch or streaming DataFrame.

    Rows are deduplicated map-side before the shuffle, so heavily duplicated keys don't cause skew.
    """
    projected = feed.select(key, *columns)
    return (
        deduplicate_within_chunks(projected, key) if feed.isStreaming else projected
    ).dropDuplicates([key])


def deduplicate_within_chunks(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by `key`. Spark only deduplicates map-side in batch queries."""

    def deduplicate_batches(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def sum_within_partitions(stream: DataFrame, amount_column: str) -> DataFrame:
    """Compute map-side partial sums of a decimal column, grouped by all other columns."""
    keys = [name for name in stream.columns if name != amount_column]
    widened = stream.select(*keys, stream[amount_column].cast("decimal(38,4)"))

    def sum_batches(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
        buffer = []
        for batch in batches:
            sums = (
                Table.from_batches([*buffer, batch])
                .group_by(keys)
                .aggregate([(amount_column, "sum")])
            )
            buffer = Table.from_arrays(sums.columns, schema=batch.schema).to_batches()
            if len(sums) > _MAX_BUFFERED_SUMS:
                yield from buffer
                buffer = []
        yield from buffer

    return widened.mapInArrow(sum_batches, widened.schema)
