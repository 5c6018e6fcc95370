"""Tests for quality metrics against reference counts, and for both filters on held-out labels."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from duewatch.llm import queries
from duewatch.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from duewatch.llm.quality_rules import judge, keep_by_rules, train_line_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    generate_junk_text,
    prose,
    with_colliding_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def line_model(spark, sample_dir):
    return train_line_model(queries.read_corpus(spark, sample_dir), max_examples=400)


def compute_expected_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated = {
        i + offset
        for i, w in enumerate(windows)
        if window_counts[w] > 1
        for offset in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return [*counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)]


def labelled(spark, sample_dir, results_df):
    return results_df.join(
        queries.read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()


def test_metrics_match_reference_counts(spark, line_model):
    rng, phrase = Random(1), " ".join(WORDS[:5])
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_junk_text(rng, 40) for _ in range(8)),
        "a\n\n \n \na\na \na\r",
    ]
    texts += [" ".join(WORDS[:count]) for count in (9, 10)]
    texts += [f"{phrase} {' '.join(WORDS[5:end])}\n{phrase}" for end in (44, 45)]
    texts += ["".join(rng.choices("ab  \n", k=200)) for _ in range(20)]
    docs = with_colliding_columns(
        documents(spark, [(None, text) for text in texts * 2]), "kept", "n_words"
    )
    rows = judge(docs, line_model).collect()
    assert [row.text for row in rows] == texts * 2
    for row in rows:
        assert [row[name] for name in METRIC_COLUMNS] == compute_expected_metrics(
            row.text or ""
        )
        assert row.kept == (not row.base_failed and row.content_share >= 0.5)


def test_filters_documents_by_content_share(spark, line_model):
    body = prose(Random(2), 60).replace("\n", " ")
    short_menu = " | ".join(WORDS[:10])
    long_menu = " | ".join(WORDS[:50])
    rows = [(1, f"{short_menu}\n\n{body}"), (2, f"{body}\n\n{long_menu}"), (3, body)]
    docs = with_colliding_columns(documents(spark, rows), "kept", "row")
    results_df = judge(docs, line_model).select(
        "base_failed", "boilerplate_lines", "content_share"
    )
    assert results_df.collect() == [
        (False, [0], 60 / 79),
        (False, [2], 60 / 159),
        (False, [], 1),
    ]
    assert (
        keep_by_rules(docs, line_model).collect() == docs.where("doc_id != 2").collect()
    )


def test_detects_boilerplate_between_content_lines(spark, line_model):
    text = f"A heading of a few words.\n{' | '.join(WORDS[:8])}\nAnd a closing line."
    assert judge(
        documents(spark, [(1, text)]), line_model
    ).first().boilerplate_lines == [1]


def test_rules_keep_clean_documents_and_reject_junk(
    spark, large_sample_dir, line_model
):
    results_df = judge(queries.read_corpus(spark, large_sample_dir), line_model).drop(
        "text"
    )
    labelled_pdf = labelled(spark, large_sample_dir, results_df)
    pass_rate = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.995 and pass_rate[0] < 0.03


def test_classifier_predicts_held_out_labels(spark, sample_dir):
    labelled_pdf = labelled(
        spark, sample_dir, queries.quality_scores(spark, sample_dir).where("held_out")
    )
    positive_rate = labelled_pdf.groupby("quality").predicted.mean()
    assert positive_rate[1] > 0.98 and positive_rate[0] < 0.1


def test_classifier_learns_from_words_and_metadata_with_edge_case_rows(spark):
    rng = Random(3)
    texts = [
        prose(rng, 30) + " casino" * 4 * (doc_id % 3 == 0) for doc_id in range(240)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_colliding_columns(documents(spark, rows), "score", "target", "quality")
    docs = docs.withColumn("site", F.when(F.col("doc_id") % 3 == 1, "farm"))
    label_rows = [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(180)] + [
        (1, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows * 2, "doc_id long, quality int")
    model = train_quality_model(docs, labels_df, metadata=["site"], max_examples=150)

    scores = [row.score for row in score_quality(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[240] and scores[241] == scores[242]
    held_out_df = docs.where("doc_id >= 180")
    assert (
        filter_by_quality(held_out_df, model).collect()
        == held_out_df.where("doc_id % 3 = 2").collect()
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, docs.selectExpr("doc_id", "int(NULL) AS quality"))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
