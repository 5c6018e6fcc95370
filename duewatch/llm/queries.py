"""Queries that run each operator on a full corpus table with its production parameters.

A corpus directory contains `documents`, `labels`, `pages` and `embeddings` as `<table>.parquet`.
Large outputs are reported as SHA-256 digests so that runs are cheap to compare.
"""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm import (
    bpe,
    html_extraction,
    language_id,
    nearest_neighbours,
    quality_rules,
)
from duewatch.llm.near_duplicates import near_duplicate_classes
from duewatch.llm.packing import plan_bucketed_batches
from duewatch.llm.passage_dedup import remove_repeated_passages
from duewatch.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    score_quality,
    train_quality_model,
)
from duewatch.llm.suffix_dedup import remove_repeated_bytes
from duewatch.llm.vocabulary import MULTILINGUAL, read_vocabulary

_NEIGHBOURS = 20
_QUERY_STRIDE = 20
# Byte length and line count. Language and source are excluded to avoid biasing scores by origin.
_QUALITY_METADATA = ("octet_length(nvl(text, ''))", "size(split(nvl(text, ''), '\\n'))")


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_vocabulary()
    decoded = bpe.decode(bpe.encode(read_corpus(spark, sf_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents `held_out` from training."""
    docs = read_corpus(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    model = language_id.train_language_model(
        docs.filter(~held_out), read_vocabulary(MULTILINGUAL)
    )
    predictions = language_id.identify_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicate_classes(read_corpus(spark, sf_dir))


def get_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the corpus quality model, holding out a quarter of the labels for evaluation."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~_in_fold(2, of=4))
    return train_quality_model(read_corpus(spark, sf_dir), labels, _QUALITY_METADATA)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was `held_out` from training."""
    scored = score_quality(read_corpus(spark, sf_dir), get_quality_model(spark, sf_dir))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", predicted
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    model = html_extraction.train_block_model(
        html_extraction.generate_layout_examples(spark)
    )
    pages = html_extraction.extract_main_text(
        read_corpus(spark, sf_dir, "pages"), model
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    return remove_repeated_passages(
        read_corpus(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch and slot."""
    return plan_bucketed_batches(
        bpe.count_tokens(read_corpus(spark, sf_dir), read_vocabulary())
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    evaluated = quality_rules.judge(docs, quality_rules.train_line_model(docs))
    return evaluated.drop("text", "boilerplate_lines")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find nearest neighbours among all embeddings, using every twentieth one as a query."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
    index = nearest_neighbours.build_index(vectors)
    n_cells = nearest_neighbours.estimate_cells_for_recall(
        index, query_vectors, _NEIGHBOURS
    )
    return nearest_neighbours.search(index, query_vectors, _NEIGHBOURS, n_cells)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated spans, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length("kept_bytes") + _total_span_length("removed")).alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def read_reference_sql(query: Callable) -> str:
    """Read the DuckDB reference SQL for a query that has a matching `.sql` file in this package."""
    return Path(__file__).with_name(f"{query.__name__}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold` among `of` equal folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
