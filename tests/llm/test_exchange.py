"""Tests for the two-level exchange across block groups, normally only used on very large corpora."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from duewatch.llm import exchange
from duewatch.llm.blocks import BLOCK_BYTES, Blocks
from duewatch.llm.exchange import Exchange
from duewatch.llm.fingerprints import mix
from duewatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import test_passage_dedup
from tests.llm.corpora import documents, generate_overlapping_texts


@pytest.fixture
def in_teams(monkeypatch):
    monkeypatch.setattr(exchange, "_LARGEST_SINGLE_TEAM", 2)


def test_hot_key_does_not_overload_any_task_at_100_terabytes():
    num_blocks = 10**14 // BLOCK_BYTES
    routing = Exchange.among(num_blocks)
    hot_key = mix(np.array([7]))
    messages_per_receiver = np.bincount(
        routing.receivers(np.arange(num_blocks), hot_key)
    )
    receivers = np.flatnonzero(messages_per_receiver)
    assert messages_per_receiver.max() < 5000 and len(receivers) < 5000
    assert len(set(routing.hubs(receivers, hot_key))) == 1
    assert len(set(routing.receivers(0, mix(np.arange(700_000))))) < 5000


def test_aggregates_counts_across_block_groups(strained, in_teams):
    def extract_keys(docs):
        keys = mix(np.array([int(text) for text in docs["text"].to_pylist()]))
        return None, keys

    def append_counts(_, docs, __, counts):
        return docs.select(["text"]).append_column("n", [counts])

    texts = [str(n % 3 and Random(n).randrange(400)) for n in range(600)]
    blocks = Blocks(documents(strained, enumerate(texts)), block_bytes=2000)
    counts_df = blocks.with_counts(extract_keys, append_counts, "text string, n long")
    assert blocks.exchange.teams > 2
    assert sorted(counts_df.collect()) == sorted(
        (text, texts.count(text)) for text in texts
    )


def test_finds_first_passage_occurrence_across_block_groups(strained, in_teams):
    ids = Random(3).choices([None, *range(60)], k=90)
    rows = list(zip(ids, generate_overlapping_texts(3, 90, 20)))
    test_passage_dedup.assert_matches_brute_force(strained, rows, 6, block_bytes=3000)


def test_finds_repeated_bytes_within_and_across_block_groups(strained, in_teams):
    # The tiny alphabet makes every anchor frequent, though most windows occur only once or twice.
    rng, length = Random(5), 12
    texts = ["".join(rng.choices("a\0", k=rng.randrange(40))) for _ in range(120)]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = [
        {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(length)
        }
        for doc_windows in windows
    ]
    docs = documents(strained, enumerate(texts))
    deduped_df = remove_repeated_bytes(
        docs, length, shard_bytes=200, block_bytes=1000
    ).orderBy("doc_id")
    actual = [
        {i for span in row.removed for i in range(*span)}
        for row in deduped_df.collect()
    ]
    assert actual == expected
