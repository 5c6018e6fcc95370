"""Language identification using unigram models over a shared subword vocabulary.

Each language has its own probability for every token. A text's likelihood is marginalised over all
its segmentations, so each language can favour a different tokenisation. The probabilities are
fitted by expectation maximisation (Kudo, "Subword regularization", ACL 2018).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm import arrays
from duewatch.llm.lattices import Lattice
from duewatch.llm.tasks import (
    ScratchTables,
    make_batch_udf,
    prepare_for_python_udf,
    sanitise_text,
)
from duewatch.llm.vocabulary import TokenFinder
from duewatch.llm.words import Words

UNDETERMINED = "und"

# Bounds the model size: it has one value per (token, language) pair and is sent to every task.
_MAX_LANGUAGES = 500
# Runs of more than 64 characters, as in scripts without spaces, are split into multiple words.
_WORD_OR_NEWLINE_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}|\n")
# Number of (word, language) pairs scored per batch.
_SCORE_BATCH_SIZE = 8000
_REMEMBERED_WORDS = 400_000
_WORD_COUNT_COLUMNS = ["lang", "word", "count"]
# Probability mass that each language distributes uniformly over all tokens.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Parameters of the per-language unigram models.

    `log_probabilities` has shape (tokens, languages) and `log_priors` has shape (languages,).
    """

    tokens: Sequence[bytes]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, tokens: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit a model to the full `text` of every row with a non-null `lang`.

    Tokens never cross word boundaries, so the texts are scanned once to compute word counts, and
    the EM iterations run over those counts. Duplicate rows are counted once per occurrence.
    """
    labelled_df = docs.filter(F.isnotnull("lang"))
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), sanitise_text()
    ).toDF("lang", "text")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").head(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    languages = list(doc_counts)
    log_probabilities = np.full(
        (len(tokens), len(languages)), -np.log(len(tokens)), np.float32
    )
    word_counts_df = prepare_for_python_udf(labelled_df).mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    with ScratchTables() as scratch:
        word_counts_df = scratch.store(
            word_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        for _ in range(iterations):
            e_step = partial(
                _compute_expected_counts,
                TokenFinder(tokens),
                languages,
                log_probabilities,
            )
            expected_df = prepare_for_python_udf(word_counts_df).mapInArrow(
                e_step, "cell long, count double"
            )
            totals = (
                expected_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
            )
            counts = np.zeros(log_probabilities.shape)
            counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
            discounted_probs = (
                (1 - _SMOOTHING) * counts / np.maximum(counts.sum(axis=0), 1)
            )
            log_probabilities = np.log(
                discounted_probs + _SMOOTHING / len(tokens)
            ).astype(np.float32)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(tokens, languages, np.log(priors), log_probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `lang_pred` column and its posterior probability, `score`.

    Scoring is case-insensitive and uses only the letters of the full `text`. A text that is null or
    has no letters gets `und` and 0, as does every text if the model has no languages. Ties are
    broken by language name. Rows are scored independently, so duplicates get the same result.
    """
    prediction = make_batch_udf(
        _LanguageScorer(model), "lang_pred string, score double"
    )(sanitise_text())
    return prepare_for_python_udf(docs).withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase runs of letters.

    The regex scans each distinct whitespace-delimited string only once.
    """
    raw_words = Words.of(texts)
    vocab_text = "\n".join(
        [*raw_words.vocabulary.to_numpy(zero_copy_only=False), ""]
    ).lower()
    matches = pa.array(
        _WORD_OR_NEWLINE_PATTERN.findall(vocab_text, concurrent=False), pa.string()
    )
    is_word = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
    match_offsets = np.append(0, np.cumsum(is_word)[~is_word])
    sizes = np.diff(match_offsets)[raw_words.ids]
    encoded = matches.filter(is_word).dictionary_encode()
    ids = encoded.indices.to_numpy()[arrays.ranges(match_offsets[raw_words.ids], sizes)]
    return Words(
        encoded.dictionary, ids, arrays.sizes_to_offsets(sizes)[raw_words.offsets]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        words = _words(batch["text"])
        langs = batch["lang"].dictionary_encode()
        lang_ids = (
            langs.indices.to_numpy().astype(np.int64).repeat(np.diff(words.offsets))
        )
        keys, counts = np.unique_counts(lang_ids << 32 | words.ids)
        columns = [
            langs.dictionary.take(keys >> 32),
            words.vocabulary.take(keys % 2**32),
            counts,
        ]
        table = pa.Table.from_batches(
            [*buffer, pa.record_batch(columns, _WORD_COUNT_COLUMNS)]
        )
        totals = table.group_by(["lang", "word"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        buffer = totals.rename_columns(_WORD_COUNT_COLUMNS).to_batches()
        if len(totals) > _REMEMBERED_WORDS:
            yield from buffer
            buffer = []
    yield from buffer


def _compute_expected_counts(
    pieces: TokenFinder,
    languages: Sequence[str],
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected token counts, keyed by flat index into `log_probabilities`."""
    flat_log_probs = log_probabilities.ravel()
    expected_counts = np.zeros(log_probabilities.size)
    for batch in batches:
        lattice = Lattice(pieces, batch["word"].to_pylist())
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        flat_indices = lattice.piece * len(languages) + lang_ids[lattice.word]
        edge_counts = (
            lattice.posteriors(flat_log_probs[flat_indices])
            * batch["count"].to_numpy()[lattice.word]
        )
        np.add.at(expected_counts, flat_indices, edge_counts)
    nonzero = np.flatnonzero(expected_counts)
    yield pa.RecordBatch.from_pydict(
        {"cell": nonzero, "count": expected_counts[nonzero]}
    )


class _LanguageScorer:
    """Scores batches of texts, caching per-word log-likelihoods across batches."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._pieces = TokenFinder(model.tokens)
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        languages = self._model.languages
        if len(self._likelihoods) * max(len(languages), 10) > 10 * _REMEMBERED_WORDS:
            self._forget()
        words = _words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        cache_ids, _, new_words = self._words.number([vocabulary])
        word_ids = cache_ids[words.ids]
        offsets = words.offsets
        new_likelihoods = map(
            self._score, batched(new_words, _SCORE_BATCH_SIZE // max(len(languages), 1))
        )
        self._likelihoods = np.concatenate([self._likelihoods, *new_likelihoods])

        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, (start, end) in enumerate(pairwise(offsets)):
            if end > start and languages:
                log_joint = self._likelihoods.take(word_ids[start:end], axis=0).sum(
                    axis=0
                )
                log_joint += self._model.log_priors
                predictions[i] = languages[log_joint.argmax()]
                scores[i] = 1 / np.exp(log_joint - log_joint.max()).sum()
        return arrays.struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )

    def _score(self, words: Sequence[str]) -> np.ndarray:
        lattice = Lattice(self._pieces, words)
        return lattice.log_likelihoods(
            self._model.log_probabilities.take(lattice.piece, axis=0)
        )

    def _forget(self) -> None:
        self._words = arrays.StringIdMapper()
        self._likelihoods = np.empty((0, len(self._model.languages)))
