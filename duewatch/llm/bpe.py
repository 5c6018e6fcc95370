"""Byte-level BPE encoding and decoding for DataFrames, using a public vocabulary's merge ranks."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from duewatch.llm.arrays import StringIdMapper, list_array, sizes_to_offsets, pack
from duewatch.llm.bpe_search import BacktrackingEncoder
from duewatch.llm.tasks import make_batch_udf, prepare_for_python_udf, sanitise_text

# Pre-tokenization pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_TOKENS = 2_000_000
_LONG_TEXT_BYTES = 2**16


def encode(
    docs: DataFrame, vocab: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode the full `text` as vocabulary ranks in `token_ids`, replacing that column if present.

    Each match of `pattern` is encoded separately, with no special tokens. Null or empty text yields
    no IDs. Rows are independent, so duplicate rows and nulls in other columns pass through.
    """
    encode_udf = make_batch_udf(Encoder(vocab, pattern).encode_all, "array<int>")
    # Prevent Spark from re-evaluating the encoder inside each Python UDF that reads the IDs.
    encode_udf = encode_udf.asNondeterministic()
    return prepare_for_python_udf(docs).withColumn(
        "token_ids", encode_udf(sanitise_text())
    )


def count_tokens(
    docs: DataFrame, vocab: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize like `encode`, but add only the token count, as `n_tokens`.

    tiktoken counts about twice as fast, but is superlinear on very long pieces and fails on some.
    Texts that could contain one fall back to the linear-time encoder. Both give the same counts.
    """
    linear_encoder = Encoder(vocab, pattern)
    ranks = {token: rank for rank, token in enumerate(vocab)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(texts), _LONG_TEXT_BYTES)
        short_texts = pc.if_else(is_long, "", texts)
        long_texts = pc.if_else(is_long, texts, "")
        counts = pa.array(
            [len(encoding.encode_ordinary(text)) for text in short_texts.to_pylist()]
        )
        if is_long.true_count:
            return pc.add(counts, linear_encoder.encode_all(long_texts).value_lengths())
        return counts

    return prepare_for_python_udf(docs).withColumn(
        "n_tokens", make_batch_udf(count_batch, "long")(sanitise_text())
    )


def decode(encoded_docs: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Decode `token_ids` to bytes in `decoded`, replacing that column if present.

    The result is null if `token_ids` is null, or contains a null or an out-of-vocabulary ID.
    """
    token_bytes = pa.array(vocab, pa.binary())

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))
        )
        parts = list_array(
            token_bytes.take(pc.if_else(in_vocab, flat_ids, None)), _offsets(ids)
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), None)

    return encoded_docs.withColumn(
        "decoded", make_batch_udf(decode_batch, "binary")("token_ids")
    )


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token IDs as little-endian uint32 values, the format that data loaders memory-map."""
    pack_udf = make_batch_udf(
        lambda batch: pack(batch.flatten().to_numpy().astype("<u4"), _offsets(batch)),
        "binary",
    )
    return pack_udf(ids)


def _offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


class Encoder:
    """Encodes batches of texts within a task, caching the token IDs of each pre-tokenized piece."""

    def __init__(self, vocab: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._tokens = vocab
        self._pattern = regex.compile(pattern)
        self._forget()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        if len(self._ids.values) > _MAX_CACHED_TOKENS:
            self._forget()
        pretokenized = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        piece_ids, offsets, new_pieces = self._pieces.number(pretokenized)
        self._ids = pa.concat_arrays([self._ids, self._backtracker.encode(new_pieces)])
        token_ids = self._ids.take(piece_ids)
        return list_array(token_ids.flatten(), _offsets(token_ids)[offsets])

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._tokens)

    def _forget(self) -> None:
        self._pieces = StringIdMapper()
        self._ids = pa.array([], pa.list_(pa.int32()))
