"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. Fingerprint the word windows whose anchor occurs more than once, and find the first occurrence
   of each fingerprint in the corpus.
2. Merge adjacent windows that recur together into passages, and fetch each passage's text from the
   document where it first occurs.
3. For each block of documents, compile its candidate passages into automata and scan all of its
   documents. Only exact word-for-word matches are removed.

Each task handles at most one block's passages, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm import arrays
from duewatch.llm.blocks import BLOCK_BYTES, Blocks
from duewatch.llm.exchange import Exchange, KeyedAggregation, pack_messages
from duewatch.llm.fingerprints import (
    MinimizerRuns,
    mix,
    find_minimizer_runs,
    window_hashes,
)
from duewatch.llm.tasks import store
from duewatch.llm.words import Words
from duewatch.operators.joins import lookup_join

_WINDOW_FIELDS = {
    "fingerprint": np.uint64,
    "doc_id": np.int64,
    "position": np.int32,
    "flags": np.uint8,
}
_ORIGIN_FIELDS = {
    "position": np.int32,
    "flags": np.uint8,
    "source": np.int32,
    "start": np.int32,
}
_LOCATION_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("block", "<i4"), ("position", "<i4")]
)
_PASSAGE_SCHEMA = "source long, start long, n_words long"
_RESULT_SCHEMA = (
    "n_words long, removed array<struct<start: long, end: long>>, kept_text string"
)
# Within the block, this window and its predecessor always occur together.
_INSEPARABLE = 1
# The window also occurs in a later document in the same block.
_RECURS_IN_BLOCK = 2
# Split longer passages into overlapping chunks, because automata are deallocated recursively.
_WINDOWS_PER_PASSAGE = 1024
_CHARACTERS_PER_AUTOMATON = 1_000_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `removed` (maximal
    removed spans as end-exclusive word offsets) and `kept_text` (the remaining words joined by
    single spaces), replacing any existing columns with these names.

    Returns one row per input row. Null text has no words. Rows with the same id, such as duplicate
    rows, are not deduplicated against each other. Rows with a null id neither lose words nor cause
    removals elsewhere. `block_bytes` controls per-task memory and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks = Blocks(docs, block_bytes)
    windows = blocks.with_counts(
        partial(_find_anchors, window),
        partial(_emit_fingerprints, window, blocks.exchange),
        f"receiver long, {_packed_schema(_WINDOW_FIELDS)}, block long",
    )
    first_location_agg = KeyedAggregation(
        _LOCATION_DTYPE,
        _unpack_locations,
        _keep_earliest_locations,
        _build_origin_replies,
        f"block long, {_packed_schema(_ORIGIN_FIELDS)}",
    )
    origins = blocks.exchange.replies(windows, first_location_agg)
    merged_windows = origins.groupBy("block").applyInArrow(
        lambda mail: _merge_windows_into_passages(mail, window),
        f"block long, {_PASSAGE_SCHEMA}",
    )
    candidates = store(merged_windows)
    requests = candidates.select(
        F.col("source").alias("block"), "start", "n_words"
    ).distinct()
    passages = blocks.receive(
        requests,
        _extract_passage_words,
        f"{_PASSAGE_SCHEMA}, first_id long, passage string",
    )
    messages = lookup_join(
        candidates, passages, ["source", "start", "n_words"], "inner"
    )
    return blocks.annotate(
        messages.select("block", "first_id", "passage"),
        _remove_passages,
        _RESULT_SCHEMA,
    )


def _packed_schema(columns: dict) -> str:
    return ", ".join(f"{name} binary" for name in columns)


def _unpack_columns(mail: pa.Table, columns: dict) -> list[np.ndarray]:
    return [arrays.unpack(mail[name], dtype)[0] for name, dtype in columns.items()]


def _lookup_doc_ids(
    docs: pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return (
        docs["doc_id"]
        .drop_null()
        .to_numpy()[np.searchsorted(offsets, positions, "right") - 1]
    )


def _find_anchors(window: int, docs: pa.Table) -> tuple[tuple, np.ndarray]:
    words = Words.of(docs["text"].filter(docs["doc_id"].is_valid()))
    hashes = words.hashes()
    runs = find_minimizer_runs(hashes, words.offsets, window)
    return (hashes, words.offsets, runs), runs.occurrences()


def _emit_fingerprints(
    window: int,
    exchange: Exchange,
    block: int,
    docs: pa.Table,
    description: tuple[np.ndarray, np.ndarray, MinimizerRuns],
    counts: np.ndarray,
) -> pa.Table:
    """Emit the first occurrence in the block of each distinct window that may be duplicated."""
    hashes, offsets, runs = description
    is_repeated = counts[: len(runs.anchor)] > 1
    positions = arrays.ranges(runs.start[is_repeated], runs.size[is_repeated])
    fingerprints = window_hashes(hashes, window)[positions]
    doc_ids = _lookup_doc_ids(docs, offsets, positions)
    _, first_idx, group_ids, group_sizes = np.unique_all(fingerprints)

    prev_group = np.where(
        np.diff(positions, prepend=-2) == 1, np.roll(group_ids, 1), -1
    )
    inseparable = (prev_group[first_idx] >= 0) & (
        group_sizes[prev_group[first_idx]] == group_sizes
    )
    inseparable[group_ids[prev_group != prev_group[first_idx][group_ids]]] = False
    flags = np.where(inseparable, _INSEPARABLE, 0).astype(np.uint8)
    flags[group_ids[doc_ids > doc_ids[first_idx][group_ids]]] |= _RECURS_IN_BLOCK

    first_idx = np.sort(first_idx)
    # Partition by a second hash, so that windows collide only if both hashes match.
    partition_hashes = mix(window_hashes(mix(hashes), window)[positions[first_idx]])
    messages = pack_messages(
        "receiver",
        exchange.receivers(block, partition_hashes),
        fingerprint=fingerprints[first_idx],
        doc_id=doc_ids[first_idx],
        position=positions[first_idx].astype(np.int32),
        flags=flags[group_ids[first_idx]],
    )
    return messages.append_column("block", pa.array(np.full(len(messages), block)))


def _unpack_locations(mail: pa.Table) -> np.ndarray:
    message_idx = arrays.row_indices(arrays.unpack(mail["flags"], np.uint8)[1])
    locations = np.empty(len(message_idx), _LOCATION_DTYPE)
    locations["key"], locations["doc_id"], locations["position"], _ = _unpack_columns(
        mail, _WINDOW_FIELDS
    )
    locations["block"] = mail["block"].to_numpy()[message_idx]
    return locations


def _keep_earliest_locations(places: np.ndarray, kind: np.ndarray) -> np.ndarray:
    order = np.lexsort([places["block"], places["doc_id"]])
    min_rank = np.full(kind.max() + 1, len(order))
    np.minimum.at(min_rank, kind[order], np.arange(len(order)))
    return places.take(order[min_rank])


def _build_origin_replies(mail: pa.Table, first: np.ndarray) -> pa.Table:
    """Build per-block replies with the first location of windows seen in an earlier document."""
    locations, (flags, _) = _unpack_locations(mail), arrays.unpack(
        mail["flags"], np.uint8
    )
    duplicate_idx = np.flatnonzero(
        (locations["doc_id"] > first["doc_id"]) | (flags & _RECURS_IN_BLOCK > 0)
    )
    return pack_messages(
        "block",
        locations["block"][duplicate_idx],
        position=locations["position"][duplicate_idx],
        flags=flags[duplicate_idx],
        source=first["block"][duplicate_idx],
        start=first["position"][duplicate_idx],
    )


def _merge_windows_into_passages(mail: pa.Table, window: int) -> pa.Table:
    """Merge adjacent windows into passages if they always occur together within the block."""
    columns = _unpack_columns(mail, _ORIGIN_FIELDS)
    order = np.argsort(columns[0])
    position, flags, source, start = (
        column[order].astype(np.int64) for column in columns
    )
    rank = np.arange(len(order))
    is_run_start = arrays.flag_run_starts(
        position - rank, source, start - rank, start // _WINDOWS_PER_PASSAGE
    )
    # Only single-word windows can be adjacent across a document boundary.
    run_offsets = arrays.run_offsets(
        is_run_start | (flags & _INSEPARABLE == 0) | (window == 1)
    )
    return pa.table(
        {
            "block": pa.repeat(mail["block"][0], len(run_offsets) - 1),
            "source": source[run_offsets[:-1]],
            "start": start[run_offsets[:-1]],
            "n_words": np.diff(run_offsets) + window - 1,
        }
    )


def _extract_passage_words(_: int, docs: pa.Table, orders: pa.Table) -> pa.Table:
    """Extract the text of the requested passages from the block where they first occur."""
    words = Words.of(docs["text"])
    starts = orders["start"].to_numpy()
    sizes = orders["n_words"].to_numpy()
    return pa.table(
        {
            "source": orders["block"],
            "start": starts,
            "n_words": sizes,
            "first_id": _lookup_doc_ids(docs, words.offsets, starts),
            "passage": words.joined(
                arrays.ranges(starts, sizes), arrays.sizes_to_offsets(sizes)
            ),
        }
    )


def _remove_passages(docs: pa.Table, passages: pa.Table) -> dict[str, pa.Array]:
    """Remove passage matches that lie within a single document whose id exceeds `first_id`."""
    texts = pa.chunked_array(
        [*docs["text"].chunks, *passages["passage"].chunks], docs["text"].type
    )
    words = Words.of(texts)
    offsets = words.offsets[: len(docs) + 1]
    passage_offsets = words.offsets[len(docs) :]
    n_words_with_id = offsets[len(docs) - docs["doc_id"].null_count]
    matches = np.fromiter(
        _find_occurrences(words, passage_offsets, n_words_with_id),
        np.dtype((np.int64, 2)),
    )
    ends, passage_idx = matches.T
    starts = ends - np.diff(passage_offsets)[passage_idx]
    in_later_doc = (
        _lookup_doc_ids(docs, offsets, starts)
        > passages["first_id"].to_numpy()[passage_idx]
    )
    should_remove = in_later_doc & (
        ends <= offsets[np.searchsorted(offsets, starts, "right")]
    )
    removed = arrays.spans_to_mask(
        starts[should_remove], ends[should_remove], offsets[-1]
    )
    return {
        "n_words": pa.array(np.diff(offsets)),
        "removed": arrays.spans_by_row(removed, offsets),
        "kept_text": words.joined(
            np.flatnonzero(~removed), arrays.sizes_to_offsets(~removed)[offsets]
        ),
    }


def _find_occurrences(
    words: Words, passages: np.ndarray, n_words: int
) -> Iterator[tuple[int, int]]:
    """Yield (exclusive end offset, passage index) for each match in the first `n_words` words.

    The automata match characters, so each word is encoded as its id in base 64. Each digit
    position uses a separate alphabet, which ensures that matches start on word boundaries.
    """
    n_digits = len(words.vocabulary).bit_length() // 6 + 1
    codes = np.column_stack(
        [(words.ids >> 6 * digit & 63) + 64 * digit for digit in range(n_digits)]
    )
    encoded = codes[:, ::-1].astype("<u2").tobytes().decode("utf-16-le")
    char_offsets = passages * n_digits
    shard_ids = (char_offsets[:-1] - char_offsets[0]) // _CHARACTERS_PER_AUTOMATON
    shard_offsets = arrays.run_offsets(arrays.flag_run_starts(shard_ids))
    for shard_start, shard_end in zip(shard_offsets, shard_offsets[1:]):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx in range(shard_start, shard_end):
            automaton.add_word(encoded[char_offsets[idx] : char_offsets[idx + 1]], idx)
        automaton.make_automaton()
        for last_char_pos, idx in automaton.iter(encoded[: n_words * n_digits]):
            yield (last_char_pos + 1) // n_digits, idx
