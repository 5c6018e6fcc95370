"""Prepare a text corpus step by step, each from one Parquet table to a new one."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm import (
    bpe,
    html_extraction,
    language_id,
    near_duplicates,
    nearest_neighbours,
    packing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    suffix_dedup,
)
from duewatch.llm.crf import ChainModel
from duewatch.llm.model_files import has_model, load_model, save_model
from duewatch.llm.vocabulary import ENGLISH, MULTILINGUAL, read_vocabulary
from duewatch.session import build_session
from duewatch.sources.folders import Folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one step and return the exit status: 1 for missing or unusable input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        # Spark would notice this too, but only after most of the work.
        if Folder(spark, args.output).has(""):
            raise ValueError(f"{args.output} exists already")
        args.step(spark.read.parquet(args.input), args).write.parquet(args.output)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """turn pages (page_id, html) into documents (doc_id, text)"""
    spark = pages.sparkSession

    def train() -> ChainModel:
        if args.labelled:
            return html_extraction.train_block_model(spark.read.parquet(args.labelled))
        return html_extraction.train_block_model(
            html_extraction.generate_layout_examples(spark)
        )

    docs = html_extraction.extract_main_text(
        pages, _model(spark, args, ChainModel, train)
    )
    return docs.drop("html", "doc_id").withColumnRenamed("page_id", "doc_id")


def _language(docs: DataFrame, args: Namespace) -> DataFrame:
    """add lang_pred and score, learning from the documents that have a lang"""

    def train() -> language_id.LanguageModel:
        return language_id.train_language_model(docs, _tokens(args))

    model = _model(docs.sparkSession, args, language_id.LanguageModel, train)
    return language_id.identify_language(docs, model)


def _rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """drop documents that are too short, too repetitive or mostly boilerplate"""
    spark = docs.sparkSession
    model = _model(
        spark, args, ChainModel, lambda: quality_rules.train_line_model(docs)
    )
    return (quality_rules.judge if args.report else quality_rules.keep_by_rules)(
        docs, model
    )


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """drop documents that a classifier takes to be of low quality"""
    spark = docs.sparkSession

    def train() -> quality_classifier.QualityModel:
        if not args.labels:
            raise ValueError("--labels is needed unless --models has a quality model")
        return quality_classifier.train_quality_model(
            docs, spark.read.parquet(args.labels)
        )

    model = _model(spark, args, quality_classifier.QualityModel, train)
    if args.report:
        return quality_classifier.score_quality(docs, model)
    return quality_classifier.filter_by_quality(docs, model, args.min_score)


def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """keep one document of each class of near duplicates"""
    if args.report:
        return near_duplicates.near_duplicate_classes(docs)
    return near_duplicates.drop_near_duplicates(docs)


def _passage_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """cut out the runs of words that an earlier document holds"""
    cut = passage_dedup.remove_repeated_passages(docs, args.words)
    if args.report:
        return cut
    return cut.withColumn("text", F.col("kept_text")).drop(
        "n_words", "removed", "kept_text"
    )


def _suffix_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """cut out the byte strings that occur more than once"""
    if args.report:
        return suffix_dedup.remove_repeated_bytes(
            docs, args.bytes, whole_characters=True
        )
    return suffix_dedup.strip_repeated_text(docs, args.bytes)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """replace each text by its token_ids"""
    return bpe.encode(docs, _tokens(args)).drop("text")


def _pack(encoded: DataFrame, args: Namespace) -> DataFrame:
    """turn encoded documents, each with a doc_id of its own, into padded batches"""
    lengths = encoded.select("doc_id", F.size("token_ids").alias("n_tokens"))
    plan = packing.plan_bucketed_batches(
        lengths, args.max_length, args.buckets, args.token_budget
    )
    return packing.fill_batches(plan, encoded, args.pad_id)


def _neighbours(vectors: DataFrame, args: Namespace) -> DataFrame:
    """find the nearest vectors (vec_id, embedding) of each query"""
    spark = vectors.sparkSession
    kind = nearest_neighbours.VectorIndex
    queries = spark.read.parquet(args.queries)
    index = _model(spark, args, kind, lambda: nearest_neighbours.build_index(vectors))
    cells = nearest_neighbours.estimate_cells_for_recall(index, queries, args.count)
    return nearest_neighbours.search(index, queries, args.count, cells)


def _tokens(args: Namespace) -> list[bytes]:
    return read_vocabulary(args.vocabulary, args.tokenizer_dir)


def _model[M](
    spark: SparkSession, args: Namespace, kind: type[M], train: Callable[[], M]
) -> M:
    """The step's model from `--models`, where it is put on first use, or else a fresh one."""
    if not args.models:
        return train()
    path = f"{args.models}/{args.command}"
    if not has_model(spark, path):
        save_model(spark, train(), path)
    return load_model(spark, kind, path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="duewatch.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="step")

    def add(
        step: Callable, learns=False, removes=False, vocabulary=None
    ) -> ArgumentParser:
        name = step.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(step)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(step=step)
        command.add_argument("input", help="Parquet table to read")
        command.add_argument("output", help="new folder for the result")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if learns:
            command.add_argument(
                "--models", help="folder that keeps what the first run learns"
            )
        if removes:
            command.add_argument(
                "--report", action="store_true", help="write the findings instead"
            )
        if vocabulary:
            command.add_argument("--tokenizer-dir", help="(default: $TOKENIZER_DIR)")
            _add_option(command, "--vocabulary", vocabulary, "rank file in that folder")
        return command

    add(_extract, learns=True).add_argument(
        "--labelled", help="table of html and main_blocks"
    )
    add(_language, learns=True, vocabulary=MULTILINGUAL)
    add(_rules, learns=True, removes=True)
    quality = add(_quality, learns=True, removes=True)
    quality.add_argument("--labels", help="table of doc_id and quality, 0 or 1")
    _add_option(quality, "--min-score", quality_classifier.THRESHOLD, "to be kept")
    add(_near_dedup, removes=True)
    _add_option(add(_passage_dedup, removes=True), "--words", 50, "in the shortest run")
    _add_option(
        add(_suffix_dedup, removes=True), "--bytes", 200, "in the shortest string"
    )
    add(_encode, vocabulary=ENGLISH)
    pack = add(_pack)
    _add_option(pack, "--max-length", 4096, "tokens in a sequence")
    _add_option(pack, "--buckets", 16, "different padded lengths")
    _add_option(pack, "--token-budget", 65_536, "tokens in a padded batch")
    _add_option(pack, "--pad-id", 50_256, "id to pad with")
    neighbours = add(_neighbours, learns=True)
    neighbours.add_argument("--queries", required=True, help="table like the input")
    _add_option(neighbours, "--count", 20, "neighbours of a query")
    return parser


def _add_option(
    command: ArgumentParser, flag: str, default: float | str, meaning: str
) -> None:
    command.add_argument(
        flag,
        type=type(default),
        default=default,
        help=f"{meaning} (default: {default})",
    )
