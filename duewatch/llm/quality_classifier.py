"""Score document quality with a factorisation machine.

Features are the hashed words of the full text, structural statistics and optional metadata.
Pairwise interactions let the model learn, for example, that capitals matter little in short texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from duewatch.llm import arrays
from duewatch.llm.factorisation import FactorisationMachine
from duewatch.llm.fingerprints import mix
from duewatch.llm.learning import SPARSE_TYPE, SparseRows, sigmoid
from duewatch.llm.tasks import make_batch_udf, prepare_for_python_udf, sanitise_text
from duewatch.llm.words import Words

THRESHOLD = 0.7

_WORD_SLOTS = 2**13
_STATISTIC_SLOTS = 2**8
_METADATA_SLOTS = 2**10
_LEVELS = 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the columns or SQL expressions it uses as metadata."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 8000,
) -> QualityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by id hash.

    `labels` has columns `doc_id` and `quality` (0 or 1). Null ids and null labels are ignored,
    multiple labels per id are averaged, and documents are deduplicated by id. Each example has
    fewer than 10,000 features, regardless of text length. With no examples, every score is 0.5.
    """
    targets = labels.groupBy("doc_id").agg(F.avg("quality").alias("target")).dropna()
    matched_targets = targets.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_targets.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    inputs = F.struct(
        sanitise_text().alias("text"),
        _metadata_hashes(docs, metadata).alias("metadata"),
    )
    examples = docs.select("doc_id", inputs.alias("inputs")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = examples.groupBy("doc_id", "target").agg(F.min("inputs").alias("inputs"))
    features_udf = make_batch_udf(
        lambda *columns: _features(*columns).to_arrow(), SPARSE_TYPE
    )
    features = features_udf("inputs.text", "inputs.metadata").alias("features")
    table = (
        prepare_for_python_udf(examples)
        .select("doc_id", "target", features)
        .toArrow()
        .sort_by("doc_id")
    )
    rows = SparseRows.from_arrow(table["features"].combine_chunks())
    n_features = _WORD_SLOTS + _STATISTIC_SLOTS + _METADATA_SLOTS
    return QualityModel(
        FactorisationMachine.fit(rows, table["target"].to_numpy(), n_features), metadata
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the predicted probability that `quality` is 1.

    Null text is scored as an empty string, and null metadata is treated as a distinct value. Rows
    are scored independently, so duplicate rows get the same score.
    """
    return prepare_for_python_udf(docs).withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return prepare_for_python_udf(docs).filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        return pa.array(sigmoid(model.machine.logits(_features(texts, metadata))))

    return make_batch_udf(score_batch, "double")(
        sanitise_text(), _metadata_hashes(docs, model.metadata)
    )


def _metadata_hashes(docs: DataFrame, expressions: Sequence[str]) -> Column:
    """Hash each expression with its value, binning numeric values by order of magnitude."""
    hashes = []
    for expression, field in zip(expressions, docs.selectExpr(*expressions).schema):
        value = F.expr(expression)
        if isinstance(field.dataType, NumericType):
            value = F.rint(F.asinh(value))
        hashes.append(F.xxhash64(F.lit(expression), value))
    return F.array(*hashes).cast("array<long>")


def _features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    all_rows = np.arange(len(texts))
    word_slots = (words.hashes() % _WORD_SLOTS).astype(np.int64)
    flat_idx, counts = np.unique_counts(
        arrays.row_indices(words.offsets) * _WORD_SLOTS + word_slots
    )
    row_idx, feature_idx = np.divmod(flat_idx, _WORD_SLOTS)
    # Square roots of the relative term frequencies give a vector with unit L2 norm.
    entries = [(row_idx, feature_idx, np.sqrt(counts / n_words[row_idx]))]

    n_distinct = np.bincount(row_idx, minlength=len(texts))
    for i, statistic in enumerate(_compute_text_statistics(words, n_distinct)):
        base_idx = _WORD_SLOTS + i * (_LEVELS + 2)
        scaled = np.sqrt(statistic)
        bin_idx = np.ceil(scaled * _LEVELS).astype(np.int64)
        entries.append((all_rows, np.full(len(texts), base_idx), 2 * statistic))
        entries.append((all_rows, base_idx + 1 + bin_idx, np.full(len(texts), 0.5)))

    hashes = mix(metadata.flatten().to_numpy()) % _METADATA_SLOTS
    feature_idx = _WORD_SLOTS + _STATISTIC_SLOTS + hashes.astype(np.int64)
    row_idx = arrays.row_indices(
        arrays.sizes_to_offsets(metadata.value_lengths().to_numpy())
    )
    entries.append((row_idx, feature_idx, np.full(len(feature_idx), 0.5)))

    row_idx, feature_idx, values = map(np.concatenate, zip(*entries))
    order = np.argsort(row_idx, kind="stable")
    offsets = arrays.sizes_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    return SparseRows(feature_idx[order], values[order].astype(np.float32), offsets)


def _compute_text_statistics(words: Words, n_distinct: np.ndarray) -> list[np.ndarray]:
    """Compute structural statistics for each text, normalised to [0, 1]."""
    n_words = np.diff(words.offsets)
    flags = [*words.traits().values(), words.in_repeated_window(5)]
    totals = [*(arrays.row_sums(flag, words.offsets) for flag in flags), n_distinct]
    mean_length = arrays.row_sums(words.lengths(), words.offsets) / np.maximum(
        n_words, 1
    )
    ratios = [total / np.maximum(n_words, 1) for total in totals]
    return [*ratios, mean_length / (mean_length + 10), n_words / (n_words + 100)]
