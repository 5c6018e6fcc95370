"""Tests for passage deduplication against a brute-force lookup of all word windows."""

from collections import Counter
from random import Random

import pytest

from duewatch.llm import passage_dedup
from duewatch.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    prose,
    with_colliding_columns,
)


def deduplicate_brute_force(rows, window):
    tokenised_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenised_docs if row[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in tokenised_docs:
        removed = set()
        for i in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[i : i + window])] < doc_id
            ):
                removed.update(range(i, i + window))
        kept_text = b" ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), tuple(sorted(removed)), kept_text.decode()


def assert_matches_brute_force(spark, rows, window, **kwargs):
    def expand_spans(spans):
        return tuple(i for span in spans for i in range(*span))

    deduped_rows = remove_repeated_passages(
        documents(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_words, expand_spans(row.removed), row.kept_text)
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(deduplicate_brute_force(rows, window))


def test_matches_brute_force_on_edge_case_rows(spark):
    long_text, duplicate_text, null_id_text = (
        prose(Random(length), length) for length in (3000, 60, 70)
    )
    texts = [
        *generate_overlapping_texts(1, 40, 120),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\t\n"),
    ]
    rows = [
        *enumerate(texts),
        *[(-1, duplicate_text)] * 2,
        (3, null_id_text),
        (None, null_id_text),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_matches_brute_force_with_small_blocks_and_automata(strained, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_CHARACTERS_PER_AUTOMATON", 100)
    ids = Random(2).sample(range(-(2**61), 2**61), 90)
    assert_matches_brute_force(
        strained,
        list(zip(ids, generate_overlapping_texts(2, 90, 20))),
        6,
        block_bytes=4000,
    )


@pytest.mark.parametrize("window", [1, 7])
def test_finds_all_overlapping_windows(strained, window):
    rng = Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(70)]
    rows = [(rng.choice([None, *range(40)]), text) for text in texts]
    assert_matches_brute_force(strained, rows, window, block_bytes=1000)


def test_keeps_passage_in_first_document_and_preserves_other_columns(spark):
    rows = [(2, "x a b c y a b"), (1, "a  b c a b c"), (3, "A b c")]
    docs = with_colliding_columns(
        documents(spark, rows), "block", "source", "n_words", "passage"
    )
    deduped_rows = remove_repeated_passages(docs, 3).orderBy("doc_id").collect()
    assert [row.kept_text for row in deduped_rows] == [
        "a b c a b c",
        "x y a b",
        "A b c",
    ]
    assert [(row.n_words, row.removed) for row in deduped_rows] == [
        (6, []),
        (7, [(1, 4)]),
        (3, []),
    ]
    assert {
        (row.block, row.source, row.passage, row["a.b"]) for row in deduped_rows
    } == {("mine",) * 4}
