"""Filter, deduplicate and pack a corpus of raw documents into training batches.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. The first stage drops null and empty texts, and the
third drops duplicate rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.bpe import count_tokens
from duewatch.llm.near_duplicates import drop_near_duplicates
from duewatch.llm.packing import plan_bucketed_batches
from duewatch.llm.quality_classifier import filter_by_quality
from duewatch.llm.quality_rules import keep_by_rules, train_line_model
from duewatch.llm.queries import get_quality_model, read_corpus
from duewatch.llm.suffix_dedup import strip_repeated_text
from duewatch.llm.tasks import ScratchTables
from duewatch.llm.vocabulary import read_vocabulary
from duewatch.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return keep_by_rules(docs, train_line_model(docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality.

    The model is trained on the full corpus because the rules leave too few low-quality examples.
    """
    return filter_by_quality(docs, get_quality_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings. Documents are kept even if their text becomes empty."""
    return strip_repeated_text(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokens of all documents to batches."""
    return plan_bucketed_batches(count_tokens(docs, read_vocabulary()))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchTables() as scratch:
        for stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
