"""Test suffix arrays against naive sorting and byte deduplication against brute-force counts."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from duewatch.llm import suffix_arrays, suffix_dedup
from duewatch.llm.exchange import Exchange
from duewatch.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from duewatch.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_text
from duewatch.llm.tasks import ScratchTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    prose,
    with_colliding_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=90
).map(b"".join)


def deduplicate_brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[pos : pos + length] for pos in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed = [False] * len(text)
        for pos, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed[pos : pos + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_brute_force(session, rows, length, **size_options):
    result = remove_repeated_bytes(
        documents(session, rows), length, **size_options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result
    ]
    assert Counter(actual) == Counter(deduplicate_brute_force(rows, length))


@given(REPETITIVE_BYTES, st.sampled_from([1, 9, 200, 5000]))
@example(b"a" * 1500, 5000)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    prefixes = [text[pos : pos + limit] for pos in suffixes]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffixes, limit).tolist() == expected_lcp


@given(
    st.lists(
        st.sets(REPETITIVE_BYTES.map(lambda b: b[:3].ljust(3, b"\0")), min_size=1),
        min_size=1,
    )
)
def test_merge_runs_flags_duplicates_across_runs(runs):
    merged, is_duplicate = merge_runs([np.array(sorted(run), "S3") for run in runs])
    counts = Counter(string for run in runs for string in run)
    assert merged.tobytes() == b"".join(sorted(counts))
    assert is_duplicate.tolist() == [counts[string] > 1 for string in sorted(counts)]


@pytest.mark.parametrize("densest_cover", [0, 5000])
@given(REPETITIVE_BYTES, st.sampled_from([1, 9, 40, 200]), st.sampled_from([0.2, 1]))
@example(b"a" * 700 + b"\0" + b"a" * 700, 200, 1)
def test_sparse_suffix_array_is_sorted_at_any_density(
    densest_cover, text, width, density
):
    rng = Random(1)
    mask = [
        pos + width <= len(text) and rng.random() < density for pos in range(len(text))
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_arrays, "_DENSEST_COVER", densest_cover)
        suffixes, lcp = suffix_arrays.build_sparse_suffix_array(
            np.frombuffer(text, np.uint8), np.array(mask, bool), width
        )
    prefixes = [text[pos : pos + width] for pos in suffixes]
    assert sorted(suffixes) == np.flatnonzero(mask).tolist()
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def test_shard_search_sorts_windows_instead_of_all_bytes(monkeypatch):
    rng = Random(7)
    argsort = np.argsort
    sort_sizes = []
    passages = [prose(rng, 80).encode()[:205] for _ in range(50)]
    segments = [
        delimiter + passage + delimiter
        for passage in passages
        for delimiter in (b"<", b">")
    ]
    offsets = 1000 * np.arange(100)
    shard = {
        "home": [0] * 100,
        "spread": [False] * 100,
        "place": offsets,
        "bytes": segments,
    }

    def argsort_spy(keys, **options):
        sort_sizes.append(len(keys))
        return argsort(keys, **options)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    spans = suffix_dedup._search_shard(
        pa.table(shard), 200, Exchange.among(1)
    ).to_pydict()
    assert (spans["start"], spans["end"]) == (list(offsets + 1), list(offsets + 206))
    assert 0 < sum(sort_sizes) < sum(map(len, segments))


def test_merges_many_short_runs_with_one_long_run():
    rng = Random(4)
    runs = [sorted(rng.sample(range(10_000), size)) for size in [3] * 100 + [5000]]
    merged, is_duplicate = merge_runs(
        [np.array([b"%04d" % n for n in run]) for run in runs]
    )
    counts = Counter(n for run in runs for n in run)
    assert merged.tolist() == [b"%04d" % n for n in sorted(counts)]
    assert is_duplicate.tolist() == [counts[n] > 1 for n in sorted(counts)]


def test_text_around_frequent_passage_is_not_materialized_for_merge(
    strained, monkeypatch
):
    rng = Random(6)
    store = ScratchTables.store
    stored_byte_counts = []
    boilerplate = "語é" * 3 + prose(rng, 60)[:205] + "語é" * 3
    # Synthetic random hex digits represent the content unique to each document.
    rows = [
        (n, boilerplate.join(rng.randbytes(80).hex() for _ in range(2)))
        for n in range(300)
    ]

    def store_spy(scratch, table):
        stored = store(scratch, table)
        if "windows" in stored.columns:
            stored_byte_counts.append(
                stored.selectExpr("sum(octet_length(windows))").first()[0]
            )
        return stored

    monkeypatch.setattr(ScratchTables, "store", store_spy)
    assert_matches_brute_force(strained, rows, 200, shard_bytes=80_000)
    assert 0 < sum(stored_byte_counts) < sum(len(text) for _, text in rows)


def test_edge_case_rows_match_brute_force(spark):
    texts = [*generate_overlapping_texts(1, 40, 80), *EDGE_CASE_TEXTS]
    duplicate_text, null_id_text = (prose(Random(seed), 60) for seed in (1, 2))
    rows = [
        *enumerate(texts),
        *[(-1, duplicate_text)] * 2,
        (3, null_id_text),
        (None, null_id_text),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length", [1, 30])
def test_small_blocks_and_shards_match_brute_force(strained, length):
    rows = list(
        enumerate(["§", *generate_overlapping_texts(2, 8 if length == 1 else 60, 14)])
    )
    assert_matches_brute_force(
        strained, rows, length, shard_bytes=2000, block_bytes=3000
    )


def test_detects_duplicates_across_shards(strained):
    # Every anchor in the common line is frequent enough to be distributed across shards.
    rng = Random(3)
    common_line = prose(rng, 6)
    endings = [prose(rng, 2) for _ in range(40)]
    rows = [
        (n, f"{prose(rng, 2)}{common_line}{endings[n // 2]}{prose(rng, 2)}")
        for n in range(80)
    ]
    assert_matches_brute_force(strained, rows, 50, shard_bytes=1000)


def test_duplicates_must_reach_min_length_within_one_document(spark):
    rows = [
        (1, "<abcde>"),
        (2, "[abcde]"),
        (3, "(vwxy"),
        (4, "z)"),
        (5, "{vwxyz}"),
        (6, "qqqqqq"),
    ]
    result = (
        remove_repeated_bytes(documents(spark, rows), 5).orderBy("doc_id").collect()
    )
    assert [row.kept_bytes for row in result] == [
        b"<>",
        b"[]",
        b"(vwxy",
        b"z)",
        b"{vwxyz}",
        b"",
    ]


def test_strips_whole_characters_and_preserves_other_columns(spark):
    column_names = ("block", "rest", "removed", "kept_bytes", "start")
    docs = with_colliding_columns(
        documents(spark, [(1, "1éabcdä1"), (2, "2ũabcdö2"), (3, None)]), *column_names
    )
    result = strip_repeated_text(docs, 5)
    assert result.columns == docs.columns
    expected = [(1, "11"), (2, "22"), (3, "")]
    assert sorted(result.collect()) == [(*row, *["mine"] * 6) for row in expected]
