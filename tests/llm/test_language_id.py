"""Tests for language identification: lattice sums against brute force, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from duewatch.llm import language_id, queries
from duewatch.llm.language_id import identify_language, train_language_model
from duewatch.llm.lattices import Lattice
from duewatch.llm.vocabulary import TokenFinder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_colliding_columns

TOKENS = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    "é".encode(),
    b"b ",
]


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for rank, token in enumerate(TOKENS):
        if data.startswith(token):
            yield from (
                [rank, *rest] for rest in enumerate_segmentations(data[len(token) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "b", "abaéba", "xyz"]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(TOKENS)))
    likelihoods = []
    expected_counts = np.zeros(len(TOKENS))
    for word in words:
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        weights = [
            math.prod(probabilities[segmentation]) for segmentation in segmentations
        ]
        likelihoods.append(sum(weights))
        for segmentation, weight in zip(segmentations, weights):
            np.add.at(expected_counts, segmentation, weight / likelihoods[-1])

    lattice = Lattice(TokenFinder(TOKENS), words)
    scores = np.log(probabilities)[lattice.piece]
    np.testing.assert_allclose(
        lattice.log_likelihoods(scores), np.log(likelihoods), atol=1e-5
    )
    actual_counts = np.bincount(lattice.piece, lattice.posteriors(scores), len(TOKENS))
    np.testing.assert_allclose(actual_counts, expected_counts, atol=1e-5)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.languages(spark, sample_dir).where("held_out")
    results_pdf = predictions_df.join(
        queries.read_corpus(spark, sample_dir), "doc_id"
    ).toPandas()
    assert len(results_pdf) > 300
    assert (results_pdf.lang_pred == results_pdf.lang).mean() > 0.99


def test_edge_case_rows_get_language_only_if_they_contain_letters(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_REMEMBERED_WORDS", 2)
    train_rows = [
        ("abab aba", "ab"),
        ("xyz zyx", "x2"),
        ("xyz zyx", "x1"),
        (None, "ab"),
        ("q", None),
    ]
    model = train_language_model(
        spark.createDataFrame(train_rows, "text string, lang string"), TOKENS
    )
    expected = {
        None: "und",
        "": "und",
        "12 ?! ́": "und",
        "ABBA, 12": "ab",
        "zyx": "x1",
        "xyz " * 2000 + "ab" * 50_000: "ab",
    }
    rows = [*enumerate(expected), (None, "zyx"), (None, "zyx")]
    docs = with_colliding_columns(documents(spark, rows), "score", "lang_pred", "lang")
    predictions = identify_language(docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    assert all(row.lang_pred == expected[row.text] for row in predictions)
    scores = {row.text: row.score for row in predictions}
    assert (scores[""], scores["zyx"]) == (0, pytest.approx(0.5, abs=1e-3))


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "abc")]).withColumn("lang", F.lit(None))
    (row,) = identify_language(docs, train_language_model(docs, TOKENS)).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize("remembered", [3, 1000])
def test_word_counts_match_regex_reference(monkeypatch, remembered):
    monkeypatch.setattr(language_id, "_REMEMBERED_WORDS", remembered)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "L'été, l'ÉTÉ!\nΟΔΟΣ Σ a1b İ",
        "ab 1 ab,",
    ] * 2
    rows = [{"lang": "xy"[i % 3 % 2], "text": text} for i, text in enumerate(texts)]
    batches = (
        pa.RecordBatch.from_pylist(rows[i : i + 2]) for i in range(0, len(rows), 2)
    )
    word_counts = Counter()
    for row in pa.Table.from_batches(language_id._count_words(batches)).to_pylist():
        word_counts[row["lang"], row["word"]] += row["count"]
    word_pattern = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}")
    assert word_counts == Counter(
        (row["lang"], word)
        for row in rows
        for word in word_pattern.findall(row["text"].lower())
    )
