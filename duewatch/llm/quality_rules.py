"""Filter out documents that are too short, too repetitive or mostly boilerplate.

A conditional random field (CRF) labels each line of a document as content or boilerplate. It is
weakly supervised: a few conservative heuristics label the clear cases, and the model generalises
to the remaining lines from their features and neighbouring lines.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm import arrays
from duewatch.llm.crf import (
    BOILERPLATE,
    CONTENT,
    EXAMPLES_TYPE,
    UNLABELLED,
    ChainModel,
    Chains,
)
from duewatch.llm.learning import SparseRows
from duewatch.llm.tasks import (
    make_batch_udf,
    prepare_for_python_udf,
    quoted,
    sample_by_hash,
    sanitise_text,
)
from duewatch.llm.words import Words

_REPEAT_WINDOW = 5
_LEGAL_NOTICE_PATTERN = (
    r"(?i)©|copyright|all rights reserved|licen[sc]e|cookie|privacy policy|terms of use"
)
_LINE_FEATURES = (
    "bias",
    "length",
    "separator",
    "symbolic",
    "numeric",
    "capitals",
    "exclaimed",
    "punctuated",
    "short",
    "stuttered",
    "repeated",
    "duplicate",
    "notice",
    "sentence",
)
# Ratio features are small. Without scaling, the influence of neighbouring lines would dominate.
_FEATURE_SCALE = 4
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "content_share": "double",
    "boilerplate_lines": "array<long>",
}


@dataclass(frozen=True)
class Rules:
    """Thresholds for keeping a document. Content share is the fraction of words in content lines."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def train_line_model(docs: DataFrame, max_examples: int = 2000) -> ChainModel:
    """Fit the line classifier on at most `max_examples` line sequences sampled across `docs`.

    With no training examples, the model labels every line as content.
    """
    texts = sample_by_hash(
        docs.select(sanitise_text().alias("text")), "text", max_examples
    )
    examples = texts.select(make_batch_udf(_build_examples, EXAMPLES_TYPE)("text"))
    return ChainModel.fit_examples(examples, len(_LINE_FEATURES), max_examples)


def judge(docs: DataFrame, model: ChainModel, rules: Rules = Rules()) -> DataFrame:
    """Add quality metrics and rule results, replacing any existing columns with the same names.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their code points.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a 5-gram that repeats within the text.
    - `base_failed`: whether the document has too few words or too many repeated words.
    - `kept`: whether the document passes both base rules and has enough content.
    - `content_share`, `boilerplate_lines`: line classifier output, with zero-based line numbers.

    Null or empty text gets 0 for all metrics and is not kept. Rows are evaluated independently, so
    duplicate rows get the same result and nulls in other columns pass through.
    """
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = make_batch_udf(partial(_compute_metrics, model), result_schema)(
        sanitise_text()
    )
    n_words = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    *counts, content_share, boilerplate_lines = (
        (name, metrics[name]) for name in _METRIC_TYPES
    )
    is_kept = ~base_failed & (metrics["content_share"] >= rules.min_content_share)
    new_columns = dict(
        [
            *counts,
            ("base_failed", base_failed),
            ("kept", is_kept),
            content_share,
            boilerplate_lines,
        ]
    )
    return prepare_for_python_udf(docs).withColumns(new_columns)


def keep_by_rules(
    docs: DataFrame, model: ChainModel, rules: Rules = Rules()
) -> DataFrame:
    """Return the rows that `judge` marks as `kept`, with their columns unchanged."""
    nested_docs = docs.select("text", F.struct(*map(quoted, docs.columns)).alias("row"))
    return judge(nested_docs, model, rules).filter("kept").select("row.*")


class _Lines:
    """The non-blank lines in a batch of texts."""

    def __init__(self, texts: pa.Array):
        lines_by_doc = pc.split_pattern(texts, "\n")
        all_lines = lines_by_doc.flatten()
        words = Words.of(all_lines)
        doc_offsets = lines_by_doc.offsets.to_numpy()
        non_blank_idx = np.flatnonzero(np.diff(words.offsets))

        self.words = Words(words.vocabulary, words.ids, words.offsets[doc_offsets])
        self.texts = all_lines.take(non_blank_idx)
        self.word_offsets = np.append(words.offsets[non_blank_idx], words.offsets[-1])
        self.offsets = np.searchsorted(non_blank_idx, doc_offsets)
        self.sizes = np.diff(self.word_offsets)
        doc_idx = arrays.row_indices(self.offsets)
        self.numbers = non_blank_idx - doc_offsets[doc_idx]
        self.is_repeated_word = self.words.in_repeated_window(_REPEAT_WINDOW)
        line_codes = self.texts.dictionary_encode().indices.to_numpy()
        self.is_duplicate = np.ones(len(non_blank_idx), bool)
        self.is_duplicate[
            np.unique(doc_idx << 32 | line_codes, return_index=True)[1]
        ] = False

    def features(self) -> dict[str, np.ndarray]:
        """Compute per-line features in [0, 1]. Ratios on very short lines are smoothed towards 0."""
        word_flags = self.words.traits() | {"repeated": self.is_repeated_word}
        ratios = {
            name: arrays.row_sums(flags, self.word_offsets) / (self.sizes + 1)
            for name, flags in word_flags.items()
        }
        is_short = self.sizes <= 20
        is_notice = np.zeros(len(is_short), bool)
        is_notice[is_short] = pc.match_substring_regex(
            self.texts.filter(is_short), _LEGAL_NOTICE_PATTERN
        )
        return ratios | {
            "bias": np.ones(len(self.sizes)),
            "length": self.sizes / (self.sizes + 20),
            "duplicate": self.is_duplicate,
            "notice": is_notice,
            "sentence": word_flags["punctuated"][self.word_offsets[1:] - 1],
        }

    def chains(self, features: dict[str, np.ndarray]) -> Chains:
        matrix = np.column_stack([features[name] for name in _LINE_FEATURES])
        return Chains(SparseRows.from_dense(_FEATURE_SCALE * matrix), self.offsets)


def _seed_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Assign heuristic labels to unambiguous lines and leave the rest unlabelled."""
    emphasis = (features["capitals"] + features["exclaimed"]) / 2
    noise = np.maximum.reduce(
        [features["separator"], features["symbolic"], features["stuttered"], emphasis]
    )
    is_boilerplate = (noise >= 0.4) | features["duplicate"] | features["notice"]
    is_content = (noise <= 0.1) & (features["repeated"] <= 0.2)
    return np.select([is_boilerplate, is_content], [BOILERPLATE, CONTENT], UNLABELLED)


def _build_examples(texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    features = lines.features()
    return lines.chains(features).examples(_seed_labels(features))


def _compute_metrics(model: ChainModel, texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    words = lines.words
    is_content = model.decode(lines.chains(lines.features()))
    n_words = np.diff(words.offsets)
    n_content_words = arrays.row_sums(lines.sizes * is_content, lines.offsets)
    boilerplate_offsets = arrays.sizes_to_offsets(~is_content)[lines.offsets]
    return arrays.struct_array(
        n_words=n_words,
        word_chars=arrays.row_sums(words.lengths(), words.offsets),
        n_symbols=arrays.row_sums(words.symbols(), words.offsets),
        n_dup_lines=arrays.row_sums(lines.is_duplicate, lines.offsets),
        n_repeat_words=arrays.row_sums(lines.is_repeated_word, words.offsets),
        content_share=n_content_words / np.maximum(n_words, 1),
        boilerplate_lines=arrays.list_array(
            lines.numbers[~is_content], boilerplate_offsets
        ),
    )
