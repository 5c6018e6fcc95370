"""Tests for the queries and pipeline on a synthetic corpus with edge cases and on empty input."""

import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random

import duckdb
import pytest

import corpus_pipeline
from duewatch.llm import queries
from duewatch.llm.tasks import store
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_junk_text, prose, write_corpus

EXPECTED_SCHEMAS = {
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicates: "doc_id:bigint,class_id:bigint,class_size:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.training_batches: "doc_id:bigint,part:int,token_start:bigint,n_tokens:bigint,"
    "bucket:int,padded_length:bigint,batch_id:bigint,slot:bigint",
    queries.rule_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,"
    "content_share:double",
    queries.similar_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
}

PASSAGE = prose(Random(100), 60)
CLEAN_TEXTS = [prose(Random(seed), 150) for seed in range(30)]
TEXTS = [
    *CLEAN_TEXTS,
    CLEAN_TEXTS[0],
    f"Foreword {CLEAN_TEXTS[1]}",
    f"{prose(Random(101), 150)} 1 {PASSAGE} 1",
    f"{prose(Random(102), 150)} 2 {PASSAGE} 2",
    *(generate_junk_text(Random(seed), 100) for seed in range(16)),
    *EDGE_CASE_TEXTS,
]
COPY = 30
NEAR_COPY = 31
QUOTED = 32
QUOTING = 33
NULL = 50
LETTER = 53


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def run_queries(spark, corpus_dir, query_fns):
    """Map queries to futures of (schema, sorted rows), running concurrently to use idle cores."""

    def run_query(query):
        result_df = query(spark.newSession(), corpus_dir)
        return result_df.schema.simpleString(), sorted(result_df.collect())

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in query_fns}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    pages = [
        None,
        "",
        "<nav><a href=/>Home</a></nav><article><p>One &amp;<p>𝟚</article>",
    ]
    vectors = [[1, 0], None, [2, 1], [0, 0], [2, 5]]
    quality_labels = [*[1] * 34, *[0] * 16, None]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), TEXTS, quality_labels, pages, vectors
    )


@pytest.fixture(scope="module")
def rows_of(spark, corpus_dir):
    futures = run_queries(spark, corpus_dir, EXPECTED_SCHEMAS)
    return lambda query: futures[query].result()[1]


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    empty_corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"), [])
    return run_queries(
        spark, empty_corpus_dir, [corpus_pipeline.run, *EXPECTED_SCHEMAS]
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(on_empty_tables, query):
    assert on_empty_tables[query].result() == (f"struct<{EXPECTED_SCHEMAS[query]}>", [])


def test_pipeline_handles_empty_input(on_empty_tables):
    expected = on_empty_tables[queries.training_batches].result()
    assert on_empty_tables[corpus_pipeline.run].result() == expected


def test_token_round_trip_reports_counts_and_digests(rows_of):
    rows = rows_of(queries.token_round_trip)
    assert [row.decoded_sha256 for row in rows] == [
        sha256_hex(text or "") for text in TEXTS
    ]
    assert rows[NULL][1:3] == (0, sha256_hex(""))
    assert rows[LETTER][1:3] == (1, sha256(struct.pack("<I", 64)).hexdigest())
    assert sum(row.n_tokens for row in rows) == sum(
        row.n_tokens for row in rows_of(queries.training_batches)
    )


def test_assigns_folds_by_doc_id_checksum(rows_of):
    checksums = [zlib.crc32(str(doc_id).encode()) for doc_id in range(len(TEXTS))]
    for query, num_folds, held_out_fold in (
        (queries.languages, 3, 1),
        (queries.quality_scores, 4, 2),
    ):
        expected = [checksum % num_folds == held_out_fold for checksum in checksums]
        assert [row.held_out for row in rows_of(query)] == expected


def test_counts_duplicate_passage_in_words_and_bytes(rows_of):
    word_stats = rows_of(queries.repeated_passages)
    byte_stats = rows_of(queries.repeated_bytes)
    remaining_text = TEXTS[QUOTING].replace(PASSAGE, "")
    assert word_stats[QUOTED].n_removed == 0
    assert word_stats[QUOTING] == (
        QUOTING,
        212,
        60,
        sha256_hex(" ".join(remaining_text.split())),
    )
    total_bytes = len(TEXTS[QUOTING].encode())
    removed_bytes = len(f" {PASSAGE} ".encode())
    assert byte_stats[QUOTED].n_removed == removed_bytes
    assert byte_stats[QUOTING] == (
        QUOTING,
        total_bytes,
        removed_bytes,
        1,
        sha256_hex(remaining_text.replace("  ", "")),
    )
    assert byte_stats[NULL] == (NULL, 0, 0, 0, sha256_hex(""))


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.repeated_bytes])
def test_query_matches_reference_sql(rows_of, corpus_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert rows_of(query) == sorted(
            connection.sql(queries.read_reference_sql(query)).fetchall()
        )


def test_near_duplicate_extraction_neighbour_and_rule_query_results(rows_of):
    clusters = rows_of(queries.near_duplicates)
    assert [row.class_id for row in clusters[COPY : QUOTING + 1]] == [
        0,
        1,
        QUOTED,
        QUOTING,
    ]
    assert [row[2:] for row in rows_of(queries.main_texts)] == [
        ("", 0),
        ("", 0),
        ("One & 𝟚", 7),
    ]
    assert rows_of(queries.similar_vectors) == [(0, 1, 2, 2), (0, 2, 4, 2)]
    assert [row.doc_id for row in rows_of(queries.rule_verdicts) if row.kept] == list(
        range(34)
    )


def test_each_pipeline_stage_produces_expected_output(spark, corpus_dir):
    docs, outputs = queries.read_corpus(spark, corpus_dir), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, corpus_dir))
        outputs[name] = {row.doc_id: row for row in docs.collect()}

    assert (
        outputs["quality_rules"].keys()
        == outputs["quality_classifier"].keys()
        == set(range(34))
    )
    deduped_ids = set(range(34)) - {COPY, NEAR_COPY}
    assert outputs["near_dedup"].keys() == outputs["packing"].keys() == deduped_ids
    expected_texts = {
        doc_id: TEXTS[doc_id].replace(f" {PASSAGE} ", "") for doc_id in deduped_ids
    }
    actual = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in outputs["suffix_dedup"].items()
    }
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_classifier_stage_drops_junk_documents(spark, corpus_dir):
    docs = queries.read_corpus(spark, corpus_dir).filter(f"doc_id < {NULL}")
    filtered_df = corpus_pipeline.quality_classifier(spark, docs, corpus_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(34))
