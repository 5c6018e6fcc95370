"""Partition a corpus into blocks of a few megabytes that exchange packed arrays via shuffles."""

import math
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.llm.arrays import flag_run_starts, pack, run_offsets, unpack
from duewatch.llm.exchange import Exchange, KeyedAggregation, pack_messages
from duewatch.llm.tasks import quoted

BLOCK_BYTES = 4 * 2**20

# Per-document overhead in a task, excluding the text.
_ROW_BYTES = 64
# A key's high bits determine its receiver, so only its low six bytes are sent.
_PACKED_KEY_DTYPE = np.dtype([("low", "<u4"), ("middle", "<u2")])
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])


class Blocks:
    """The rows of `docs`, hash-partitioned into `count` blocks by `doc_id` and `text`.

    This distributes duplicate texts and documents from the same source evenly. Rows within a
    block have a deterministic order, by `doc_id` with nulls last, so positions are stable across
    steps and task retries. `docs` is scanned more than once.

    Texts are sanitized to valid UTF-8 unless `raw` is set.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, raw: bool = False
    ):
        text = F.col("text") if raw else F.make_valid_utf8(F.col("text").cast("string"))
        size_expr = F.zeroifnull(F.sum(F.octet_length(F.col("text").cast("string"))))
        self.documents, text_bytes = docs.agg(F.count("*"), size_expr).first()
        total = text_bytes + self.documents * _ROW_BYTES
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            1, math.ceil(total / block_bytes), min(cores, total * 16 // block_bytes)
        )
        self.exchange = Exchange.among(self.count)
        self._columns = docs.columns
        self._rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).alias("block"),
            F.col("doc_id").cast("long").alias("doc_id"),
            text.alias("text"),
            F.struct(*map(quoted, docs.drop("text").columns)).alias("rest"),
        )

    def receive(
        self,
        mail: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents with `mail` by block and apply `func(block_id, docs, messages)`."""

        def process_block(key, docs, messages):
            return func(key[0].as_py(), _sort_docs(docs), messages)

        return (
            self._grouped()
            .cogroup(mail.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def annotate(
        self, mail: DataFrame, func: Callable[[pa.Table, pa.Table], dict], schema: str
    ) -> DataFrame:
        """Add the columns returned by `func(docs, messages)`, replacing any with the same name."""

        def add_columns(_, docs, messages):
            return pa.table(
                {"text": docs["text"], "rest": docs["rest"], **func(docs, messages)}
            )

        added_schema = StructType.fromDDL(schema)
        fields = [*self._rows.select("text", "rest").schema, *added_schema]
        passthrough_cols = [
            F.col("text" if name.lower() == "text" else f"rest.{quoted(name)}").alias(
                name
            )
            for name in self._columns
            if name.lower() not in added_schema.names
        ]
        return self.receive(mail, add_columns, StructType(fields)).select(
            *passthrough_cols, *added_schema.names
        )

    def with_counts(
        self,
        extract_features: Callable[[pa.Table], tuple[Any, np.ndarray]],
        func: Callable[[int, pa.Table, Any, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across blocks, then apply `func(block_id, docs, features, counts)` per block.

        `extract_features(docs)` returns features and uniformly distributed 64-bit keys. `counts`
        holds each key's total frequency across all blocks and never underestimates. Within one
        exchange group, about one key in 400 million collides and is counted together with
        another; at 100 TB, the rate is one in 80,000.
        """
        exchange = self.exchange

        def emit_partial_counts(key, docs):
            keys = np.sort(extract_features(_sort_docs(docs))[1])
            runs = run_offsets(flag_run_starts(keys))
            keys = keys[runs[:-1]]
            packed_keys = np.empty(len(keys), _PACKED_KEY_DTYPE)
            packed_keys["low"], packed_keys["middle"] = keys, keys >> 32
            counts = np.diff(runs).astype(np.uint32)
            receivers = exchange.receivers(key[0].as_py(), keys)
            messages = pack_messages(
                "receiver", receivers, keys=packed_keys, counts=counts
            )
            return messages.append_column("block", pa.repeat(key[0], len(messages)))

        def process_block(block_id, docs, replies):
            features, keys = extract_features(docs)
            totals, _ = unpack(replies.sort_by("receiver")["totals"], np.int64)
            return func(
                block_id,
                docs,
                features,
                totals[np.unique_inverse(keys).inverse_indices],
            )

        messages = self._grouped().applyInArrow(
            emit_partial_counts, "receiver long, keys binary, counts binary, block long"
        )
        reply_schema = "receiver long, block long, totals binary"
        replies = exchange.replies(
            messages,
            KeyedAggregation(
                _COUNT_DTYPE,
                _unpack_counts,
                _sum_counts_by_key,
                _build_total_replies,
                reply_schema,
            ),
        )
        return self.receive(replies, process_block, schema)

    def _grouped(self) -> GroupedData:
        # Re-alias the columns so a plan can reference the blocks twice. Spark reuses the shuffle.
        return self._rows.toDF(*self._rows.columns).groupBy("block")


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _unpack_counts(mail: pa.Table) -> np.ndarray:
    packed_keys, _ = unpack(mail["keys"], _PACKED_KEY_DTYPE)
    entries = np.empty(len(packed_keys), _COUNT_DTYPE)
    entries["key"] = packed_keys["middle"].astype(np.uint64) << 32 | packed_keys["low"]
    entries["count"], _ = unpack(mail["counts"], np.uint32)
    return entries


def _sum_counts_by_key(entries: np.ndarray, kind: np.ndarray) -> np.ndarray:
    sums = np.empty(kind.max() + 1, _COUNT_DTYPE)
    sums["count"] = np.bincount(kind, entries["count"])
    return sums


def _build_total_replies(mail: pa.Table, overall: np.ndarray) -> pa.Table:
    totals = pack(overall["count"], unpack(mail["counts"], np.uint32)[1])
    return mail.select(["receiver", "block"]).append_column("totals", totals)
