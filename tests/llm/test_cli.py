"""Tests for the CLI steps from HTML pages to training batches, and for model persistence."""

from dataclasses import asdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from duewatch.llm.cli import main
from duewatch.llm.crf import ChainModel
from duewatch.llm.factorisation import FactorisationMachine
from duewatch.llm.language_id import LanguageModel
from duewatch.llm.model_files import has_model, load_model, save_model
from duewatch.llm.quality_classifier import QualityModel
from tests.llm.corpora import generate_junk_text, prose, write_corpus

pytestmark = pytest.mark.usefixtures("spark")

CLEAN_TEXTS = [" ".join(prose(Random(seed), 120).split()) for seed in range(24)]
JUNK_TEXTS = [generate_junk_text(Random(seed), 100) for seed in range(20)]


def run(step, source, output, *options):
    assert main([step, str(source), str(output), *map(str, options)]) == 0
    return pq.read_table(output).to_pylist()


def test_each_step_reads_previous_step_output(tmp_path, tokens):
    quote = " ".join(CLEAN_TEXTS[1].split()[:60])
    articles = [
        *CLEAN_TEXTS[:3],
        CLEAN_TEXTS[0],
        "Too short.",
        f"{CLEAN_TEXTS[3]} {quote}",
    ]
    pages = [
        f"<nav><a href=/>Home</a></nav><article><p>{text}</article>"
        for text in articles
    ]
    source = f"{write_corpus(tmp_path, [], pages=[*pages, None])}/pages.parquet"
    for (
        step
    ) in "extract rules near-dedup passage-dedup suffix-dedup encode pack".split():
        batches, source = run(step, source, tmp_path / step), tmp_path / step
    sequences = [
        ids[:n] for row in batches for ids, n in zip(row["input_ids"], row["lengths"])
    ]
    texts = [b"".join(tokens[rank] for rank in ids).decode() for ids in sequences]
    assert sorted(texts) == sorted(CLEAN_TEXTS[:4])


def test_saved_quality_model_filters_unlabelled_corpus(tmp_path, tmp_path_factory):
    train_dir = write_corpus(
        tmp_path, CLEAN_TEXTS[:20] + JUNK_TEXTS[:16], [1] * 20 + [0] * 16
    )
    test_dir = write_corpus(
        tmp_path_factory.mktemp("second"), CLEAN_TEXTS[20:] + JUNK_TEXTS[16:]
    )
    model_args = ("--models", tmp_path / "models")
    label_args = ("--labels", f"{train_dir}/labels.parquet")
    train_path = f"{train_dir}/documents.parquet"
    scored = run(
        "quality", train_path, tmp_path / "a", "--report", *model_args, *label_args
    )
    assert sorted(row["doc_id"] for row in scored if row["score"] < 0.5) == list(
        range(20, 36)
    )
    filtered = run(
        "quality", f"{test_dir}/documents.parquet", tmp_path / "b", *model_args
    )
    assert sorted(row["text"] for row in filtered) == sorted(CLEAN_TEXTS[20:])


def test_applies_saved_index_and_language_model(tmp_path):
    corpus_dir = write_corpus(
        tmp_path, ["ka lo", "12"], vectors=[[1, 0], [2, 1], [0, 5]]
    )
    vectors_path = f"{corpus_dir}/embeddings.parquet"
    model_args = ("--models", tmp_path / "models")
    hits = run(
        "neighbours",
        vectors_path,
        tmp_path / "a",
        "--queries",
        vectors_path,
        "--count",
        1,
        *model_args,
    )
    assert {hit["query_id"]: hit["vec_id"] for hit in hits} == {0: 1, 1: 2, 2: 1}
    predictions = run(
        "language", f"{corpus_dir}/documents.parquet", tmp_path / "b", *model_args
    )
    assert {row["doc_id"]: row["lang_pred"] for row in predictions} == {
        0: "xx",
        1: "und",
    }


@pytest.mark.parametrize(
    ("step", "output", "complaint"),
    [
        ("quality", "new", "--labels is needed"),
        ("encode", "new", "TOKENIZER_DIR"),
        ("pack", "new", "token_ids"),
        ("rules", "labels.parquet", "exists already"),
    ],
)
def test_invalid_usage_reports_error(
    tmp_path, capsys, monkeypatch, step, output, complaint
):
    monkeypatch.delenv("TOKENIZER_DIR")
    corpus_dir = write_corpus(tmp_path, CLEAN_TEXTS[:1])
    assert (
        main([step, f"{corpus_dir}/documents.parquet", f"{corpus_dir}/{output}"]) == 1
    )
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "model",
    [
        ChainModel(np.array([0.1, -np.inf]), np.eye(2)),
        QualityModel(FactorisationMachine(np.ones((3, 4))), []),
        LanguageModel(
            [b"\0", b"\xff\0"], [], np.empty(0), np.empty((2, 0), np.float32)
        ),
    ],
)
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, model):
    path = str(tmp_path)
    assert not has_model(spark, path)
    save_model(spark, model, path)
    np.testing.assert_equal(asdict(load_model(spark, type(model), path)), asdict(model))
    with pytest.raises(Exception, match="already exists"):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="holds no FactorisationMachine"):
        load_model(spark, FactorisationMachine, path)
