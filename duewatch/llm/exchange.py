"""Aggregate entries by key across many senders, in tasks of bounded size.

Deduplication handles about as many keys as the corpus has words. As Spark rows these would take
many times the space of the text, so each sender pre-aggregates its entries and sends one message,
a row of packed arrays, to the receiver of each key range.

With millions of senders, messages would shrink to a single key again, and a hot key would reach
its receiver millions of times. For large `n`, the `n` senders are therefore split into `sqrt(n)`
groups (`teams`) with their own receivers, which forward partial aggregates to second-level
reducers (`hubs`). Regardless of key skew, each sender, receiver and reducer then handles at most
`sqrt(n)` messages: 5,000 for the blocks of a 100 TB corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.llm.arrays import flag_run_starts, pack, run_offsets, unpack
from duewatch.llm.fingerprints import mix

# Up to this many senders, messages are large enough that a second level isn't worth its cost.
_LARGEST_SINGLE_TEAM = 8192


@dataclass(frozen=True)
class KeyedAggregation:
    """A per-key aggregation and the replies it returns to the senders.

    - `read(messages)` decodes messages into records of dtype `entry`, which has a `key` field.
    - `combine(entries, group_ids)` reduces each group, numbered from 0, to one entry. It is also
      applied to partial aggregates, so it must be associative and commutative.
    - `answer(messages, totals)` builds rows of `schema` from the final aggregate for each entry.
    """

    entry: np.dtype
    read: Callable[[pa.Table], np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    answer: Callable[[pa.Table, np.ndarray], pa.Table]
    schema: str

    def by_key(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one aggregate per key, and each input entry's index into those aggregates."""
        keys, group_ids = np.unique_inverse(entries["key"])
        combined = self.combine(entries, group_ids)
        combined["key"] = keys
        return combined, group_ids


@dataclass(frozen=True)
class Exchange:
    """A shuffle of `teams` sender groups by `ranges` key ranges, with one receiver per pair."""

    teams: int
    ranges: int

    @classmethod
    def among(cls, n_senders: int) -> Self:
        """Create an exchange with about one receiver (and reducer, if needed) per sender."""
        if n_senders <= _LARGEST_SINGLE_TEAM:
            return cls(1, n_senders)
        grid_size = math.isqrt(n_senders - 1) + 1
        return cls(grid_size, grid_size)

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Range-partition a sender's uniform 64-bit keys. Receiver ids increase with the keys."""
        return sender % self.teams * self.ranges + _assign_key_ranges(keys, self.ranges)

    def hubs(self, receiver: int, keys: np.ndarray) -> np.ndarray:
        """Map a receiver's keys to the reducers that merge them across sender groups."""
        return receiver % self.ranges * self.teams + _assign_key_ranges(
            mix(keys), self.teams
        )

    def replies(self, messages: DataFrame, agg: KeyedAggregation) -> DataFrame:
        """Run `agg` over `messages`, which need a `receiver` column, and return its replies."""

        def aggregate_and_reply(batch):
            return agg.answer(batch, np.take(*agg.by_key(agg.read(batch))))

        def compute_partials(key, batch):
            partials, _ = agg.by_key(agg.read(batch))
            outgoing = pack_messages(
                "hub", self.hubs(key[0].as_py(), partials["key"]), entries=partials
            )
            return outgoing.append_column("receiver", pa.repeat(key[0], len(outgoing)))

        def merge_partials(batch):
            partials, offsets = unpack(batch["entries"], agg.entry)
            totals = pack(np.take(*agg.by_key(partials)), offsets)
            return pa.table({"receiver": batch["receiver"], "entries": totals})

        def build_replies(batch, merged_batch):
            totals, _ = unpack(merged_batch["entries"], agg.entry)
            group_ids = np.unique_inverse(agg.read(batch)["key"]).inverse_indices
            return agg.answer(batch, totals.take(np.argsort(totals["key"])[group_ids]))

        by_receiver = messages.groupBy("receiver")
        if self.teams == 1:
            return by_receiver.applyInArrow(aggregate_and_reply, agg.schema)
        partials_df = by_receiver.applyInArrow(
            compute_partials, "hub long, entries binary, receiver long"
        )
        totals_df = partials_df.groupBy("hub").applyInArrow(
            merge_partials, "receiver long, entries binary"
        )
        # Re-alias the columns to avoid ambiguous references, as `messages` is in the plan twice.
        by_receiver = messages.toDF(*messages.columns).groupBy("receiver")
        return by_receiver.cogroup(totals_df.groupBy("receiver")).applyInArrow(
            build_replies, agg.schema
        )


def pack_messages(
    name: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per destination (column `name`), with each column packed in input order."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(flag_run_starts(destinations[order]))
    packed = {
        column: pack(values.take(order), offsets) for column, values in columns.items()
    }
    return pa.table(
        {name: destinations[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def _assign_key_ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)
