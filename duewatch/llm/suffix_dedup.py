"""Exact substring deduplication using sharded suffix arrays.

Comparing all pairs of shards would be quadratic in the corpus size, so the data is partitioned
by content:

1. Texts are split into overlapping segments, each a run of windows that share an anchor
   (minimizer). Segments whose anchor is unique in the corpus can't contain a duplicate.
2. The remaining segments are sharded by anchor. Each shard builds a suffix array over its window
   starts. Adjacent suffixes whose common prefix covers a whole window are duplicates.
3. A hot anchor that is too frequent for one shard is salted across several, after dropping windows
   with a unique fingerprint. Each of these shards emits a sorted run of distinct windows, and the
   runs are merged by binary search. With very many shards, the merge has two levels: first within
   shard groups, then across them.

Hashes only determine where bytes are compared, so the result is exact.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duewatch.llm import arrays
from duewatch.llm.blocks import BLOCK_BYTES, Blocks
from duewatch.llm.exchange import Exchange, pack_messages
from duewatch.llm.fingerprints import (
    MinimizerRuns,
    mix,
    find_minimizer_runs,
    window_hashes,
    window_starts,
)
from duewatch.llm.suffix_arrays import merge_runs, build_sparse_suffix_array
from duewatch.llm.tasks import ScratchTables, quoted
from duewatch.sources.workspace import materialize

_SEGMENT_SCHEMA = "home long, spread boolean, place long, bytes binary"
_SPAN_SCHEMA = "start long, end long"
_SEARCH_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, merger long, windows binary, places binary"
_RESULT_SCHEMA = "removed array<struct<start: long, end: long>>, kept_bytes binary"
# `place` is a global byte position: block ID in the high bits, offset in the block in these low bits.
_POSITION_BITS = 32
_SETTLED = -1


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    shard_bytes: int = 2**20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte of `text` covered by a duplicated substring of `length` bytes.

    Adds or replaces two columns: `removed`, the maximal removed spans as end-exclusive UTF-8 byte
    offsets, and `kept_bytes`. All occurrences are removed, including the first, overlapping ones
    and those within a single document. With `whole_characters`, spans are expanded to character
    boundaries so that `kept_bytes` is valid UTF-8.

    Returns one row per input row. Null text is treated as empty, and duplicate rows count as
    separate occurrences. `doc_id` is only used for partitioning and may be null.
    `shard_bytes` and `block_bytes` control memory per task and don't affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    blocks = Blocks(docs, block_bytes)
    segments_per_bucket = max(2, shard_bytes // (4 * length))
    segments = blocks.with_counts(
        partial(_find_anchors, length),
        partial(_emit_candidate_segments, length, segments_per_bucket),
        _SEGMENT_SCHEMA,
    )
    with ScratchTables() as scratch:
        segments, total_bytes = _store_trimmed_segments(
            segments, length, block_bytes, scratch
        )
        num_shards = math.ceil((total_bytes or 1) / shard_bytes)
        spans = materialize(_find_repeated_spans(segments, length, num_shards, scratch))
    block_spans = spans.withColumn("block", F.shiftright("start", _POSITION_BITS))
    return blocks.annotate(
        block_spans, partial(_remove_spans, whole_characters), _RESULT_SCHEMA
    )


def strip_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Replace `text` with the output of `remove_repeated_bytes`, keeping only whole characters."""
    other_columns = F.struct(*map(quoted, docs.drop("text").columns)).alias("rest")
    deduplicated = remove_repeated_bytes(
        docs.select("doc_id", "text", other_columns), length, whole_characters=True
    )
    text = F.col("kept_bytes").cast("string").alias("text")
    return deduplicated.select("rest.*", text).select(*map(quoted, docs.columns))


def _store_trimmed_segments(
    segments: DataFrame, length: int, block_bytes: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Trim salted segments to candidate windows, and return all segments and their total size.

    Most windows around a frequent passage extend into unique text. Without trimming, each would
    be materialized for the merge, costing `length` bytes for every byte of text.
    """
    size = F.octet_length("bytes")
    is_salted = F.col("spread")
    sizes = F.array(
        *(
            F.zeroifnull(F.sum(F.when(condition, size)))
            for condition in (~is_salted, is_salted)
        )
    )
    segments, (unsalted_size, salted_size) = scratch.store_measured(segments, sizes)
    if salted_size:
        salted = segments.filter(is_salted).selectExpr(
            "place AS doc_id", "bytes AS text", "home"
        )
        # Use smaller blocks because a fingerprint is computed for every byte.
        trimmed = Blocks(salted, math.ceil(block_bytes / 4), raw=True).with_counts(
            partial(_compute_fingerprints, length),
            partial(_extract_recurring_segments, length),
            _SEGMENT_SCHEMA,
        )
        trimmed, (_, salted_size) = scratch.store_measured(trimmed, sizes)
        segments = segments.filter(~is_salted).union(trimmed)
    return segments, unsalted_size + salted_size


def _find_repeated_spans(
    segments: DataFrame, length: int, num_shards: int, scratch: ScratchTables
) -> DataFrame:
    def run_stage(
        groups: GroupedData, stage_fn: Callable
    ) -> tuple[DataFrame, GroupedData]:
        results = groups.applyInArrow(
            lambda group: stage_fn(group, length, exchange), _SEARCH_RESULT_SCHEMA
        )
        results = scratch.store(results)
        runs = (
            results.filter(F.isnotnull("merger")).drop("start", "end").groupBy("merger")
        )
        return results.filter(F.isnull("merger")).select("start", "end"), runs

    exchange = Exchange.among(num_shards)
    sharded = segments.withColumn("home", F.pmod("home", F.lit(num_shards))).groupBy(
        "home"
    )
    spans, runs = run_stage(sharded, _search_shard)
    if exchange.teams > 1:
        group_spans, runs = run_stage(runs, _merge_shard_group)
        spans = spans.union(group_spans)
    return spans.union(
        runs.applyInArrow(lambda group: _merge(group, length)[0], _SPAN_SCHEMA)
    )


def _find_anchors(length: int, docs: pa.Table) -> tuple[MinimizerRuns, np.ndarray]:
    minimizer_runs = find_minimizer_runs(*arrays.unpack(docs["text"], np.uint8), length)
    return minimizer_runs, minimizer_runs.occurrences()


def _emit_candidate_segments(
    length: int,
    per_home: int,
    block: int,
    docs: pa.Table,
    found: MinimizerRuns,
    counts: np.ndarray,
) -> pa.Table:
    """Return a block's segments with a non-unique anchor, salting hot anchors across buckets."""
    candidates = np.flatnonzero(counts[: len(found.anchor)] > 1)
    starts = found.start[candidates]
    num_buckets = -(-counts[candidates] // per_home)
    ends = starts + found.size[candidates] + length - 1
    positions = (block << _POSITION_BITS) + starts
    shard_keys = mix(
        found.anchor[candidates] + mix(positions) % num_buckets.astype(np.uint64)
    )
    return pa.table(
        {
            "home": shard_keys.view(np.int64),
            "spread": num_buckets > 1,
            "place": positions,
            "bytes": _slice_bytes(
                arrays.unpack(docs["text"], np.uint8)[0], starts, ends
            ),
        }
    )


def _compute_fingerprints(
    length: int, segments: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.unpack(segments["text"], np.uint8)
    windows = np.flatnonzero(window_starts(offsets, length))
    return windows, mix(window_hashes(data, length)[windows])


def _extract_recurring_segments(
    length: int, _: int, segments: pa.Table, windows: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Return one segment for each run of windows with non-unique fingerprints."""
    data, offsets = arrays.unpack(segments["text"], np.uint8)
    is_candidate = np.zeros(len(data), bool)
    is_candidate[windows] = counts > 1
    runs = arrays.spans_by_row(is_candidate, offsets)
    row_ids = runs.value_parent_indices().to_numpy()
    run_starts, run_ends = (field.to_numpy() for field in runs.flatten().flatten())
    return pa.table(
        {
            "home": pc.struct_field(segments["rest"], "home").to_numpy()[row_ids],
            "spread": np.ones(len(row_ids), bool),
            "place": segments["doc_id"].to_numpy()[row_ids] + run_starts,
            "bytes": _slice_bytes(
                data,
                offsets[row_ids] + run_starts,
                offsets[row_ids] + run_ends + length - 1,
            ),
        }
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    buffer = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([buffer[start:end] for start, end in spans], pa.binary())


def _search_shard(shard: pa.Table, length: int, exchange: Exchange) -> pa.Table:
    """Return the duplicate spans within a shard and its sorted runs for the cross-shard merge."""
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    data, offsets = arrays.unpack(encoded.dictionary, np.uint8)
    segment_ids = encoded.indices.to_numpy()
    positions = shard["place"].to_numpy()
    sizes = np.diff(offsets)
    # Index identical segments once, weighted by count. Suffixes that start no window get weight 0.
    weights = np.repeat(np.bincount(segment_ids), sizes) * window_starts(
        offsets, length
    )

    suffixes, lcp = build_sparse_suffix_array(data, weights > 0, length)
    window_ids = np.cumsum(lcp < length)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = np.bincount(window_ids, weights[suffixes])[window_ids] > 1

    runs = arrays.spans_by_row(is_duplicate, offsets).take(segment_ids)
    base_positions = positions[runs.value_parent_indices().to_numpy()]
    run_starts, run_ends = (field.to_numpy() for field in runs.flatten().flatten())
    spans = pa.table(
        {
            "start": base_positions + run_starts,
            "end": base_positions + run_ends + length - 1,
        }
    )

    first_rows = np.unique(segment_ids, return_index=True)[1]
    is_salted = np.repeat(shard["spread"].to_numpy()[first_rows], sizes)
    to_merge = suffixes[arrays.flag_run_starts(window_ids) & is_salted[suffixes]]
    parent_ids = np.searchsorted(offsets, to_merge, "right") - 1
    hashes = window_hashes(data[: to_merge.max(initial=0) + length], length)[to_merge]
    sorted_runs = pack_messages(
        "merger",
        exchange.receivers(shard["home"][0].as_py(), mix(hashes)),
        windows=sliding_window_view(data, length)[to_merge].view(f"S{length}").ravel(),
        places=np.where(
            is_duplicate[to_merge],
            _SETTLED,
            positions[first_rows[parent_ids]] + to_merge - offsets[parent_ids],
        ),
    )
    return pa.concat_tables([spans, sorted_runs], promote_options="default")


def _merge(
    sorted_runs: pa.Table, length: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Merge sorted runs, returning new cross-run duplicate spans, merged windows and positions."""
    windows, offsets = arrays.unpack(sorted_runs["windows"], f"S{length}")
    positions, _ = arrays.unpack(sorted_runs["places"], np.int64)
    merged, is_duplicate = merge_runs(np.split(windows, offsets[1:-1]))
    indices = np.searchsorted(merged, windows)
    starts = positions[is_duplicate[indices] & (positions != _SETTLED)]
    merged_positions = np.empty(len(merged), np.int64)
    merged_positions[indices] = np.where(is_duplicate[indices], _SETTLED, positions)
    return pa.table({"start": starts, "end": starts + length}), merged, merged_positions


def _merge_shard_group(
    sorted_runs: pa.Table, length: int, exchange: Exchange
) -> pa.Table:
    """Return the duplicate spans within a shard group and its runs for the cross-group merge."""
    spans, windows, positions = _merge(sorted_runs, length)
    hashes = np.fromiter(map(xxh3_64_intdigest, windows.tolist()), np.uint64)
    reducer_ids = exchange.hubs(sorted_runs["merger"][0].as_py(), hashes)
    output_runs = pack_messages(
        "merger", reducer_ids, windows=windows, places=positions
    )
    return pa.concat_tables([spans, output_runs], promote_options="default")


def _remove_spans(
    whole_characters: bool, docs: pa.Table, spans: pa.Table
) -> dict[str, pa.Array]:
    data, offsets = arrays.unpack(docs["text"], np.uint8)
    starts, ends = (
        spans[name].to_numpy() % 2**_POSITION_BITS for name in ("start", "end")
    )
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_removed = arrays.spans_to_mask(starts, ends, len(data))
    output_sizes = [
        np.count_nonzero(~mask) for mask in np.split(is_removed, offsets[1:-1])
    ]
    return {
        "removed": arrays.spans_by_row(is_removed, offsets),
        "kept_bytes": arrays.pack(
            data[~is_removed], arrays.sizes_to_offsets(output_sizes)
        ),
    }
