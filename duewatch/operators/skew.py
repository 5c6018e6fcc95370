"""Data skew detection: find the hot keys that have too many rows for a single task.

Hot keys are estimated from a sample, which affects only how work is distributed, never results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.02
# A key with fewer rows fits easily in one task, regardless of its share of the table.
_MIN_HOT_ROWS = 30_000
_SPLITS_PER_PARTITION = 4
# Any key outside the top 1000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values in the `keys` columns, with the number of splits each needs."""

    keys: Sequence[str]
    pieces_by_hash: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.pieces_by_hash))

    def pieces(self) -> Column:
        """Return the number of splits for a row's key, which is 1 unless the key is hot."""
        hashes, split_counts = map(list, zip(*self.pieces_by_hash.items()))
        splits_by_hash = F.map_from_arrays(
            F.lit(hashes).cast("array<bigint>"), F.lit(split_counts)
        )
        return F.when(self.is_hot(), splits_by_hash[F.xxhash64(*self.keys)]).otherwise(
            1
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys, including null, that would skew a partition. Tiny tables are not scanned."""
    if fits_broadcast_threshold(df, share=0.1):
        return HotKeys(keys)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.rollup("key")
        .count()
        .filter(F.col("count") >= _MIN_HOT_ROWS * _SAMPLE_FRACTION)
    )
    top_counts = dict(
        counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    sample_size = top_counts.pop(None, 0)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_size = sample_size / (num_partitions * _SPLITS_PER_PARTITION)
    return HotKeys(
        keys,
        {
            key: math.ceil(n / split_size)
            for key, n in top_counts.items()
            if n > split_size
        },
    )


def fits_broadcast_threshold(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether Spark's size estimate is at most `share` times the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= share * threshold
