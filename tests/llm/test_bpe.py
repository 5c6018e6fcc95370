"""Tests for the backtracking BPE encoder against tiktoken's merge-based one, and for decoding."""

from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm import bpe
from duewatch.llm.vocabulary import ENGLISH, MULTILINGUAL, read_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_colliding_columns

AMBIGUOUS_FRAGMENTS = [
    "a",
    "e",
    "s",
    "th",
    "ing",
    "=",
    "-",
    "0",
    " ",
    "\n",
    "'s",
    "é",
    "語",
    "\x1c",
    "\xa0",
]


@cache
def encoders(name):
    tokens = read_vocabulary(name)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Encoder(tokens), reference


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(AMBIGUOUS_FRAGMENTS), min_size=30).map("".join)
    )
)
def test_encoder_matches_tiktoken(name, texts):
    encoder, reference = encoders(name)
    actual_ids = encoder.encode_all(pa.array(texts, pa.string())).to_pylist()
    assert actual_ids == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
def test_encoder_matches_tiktoken_on_concatenated_vocabulary(name):
    text = b"".join(read_vocabulary(name)).decode(errors="ignore")
    texts = [text, text[::7].replace(" ", "")]
    encoder, reference = encoders(name)
    assert encoder.encode_all(pa.array(texts)).to_pylist() == reference.encode_batch(
        texts
    )


def test_edge_case_rows_round_trip(spark, tokens):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "<|endoftext|> isn't special")] * 2]
    rows.append((-1, "a long text " * 9000))
    docs_df = with_colliding_columns(documents(spark, rows), "token_ids", "decoded")
    decoded_rows = bpe.decode(bpe.encode(docs_df, tokens), tokens).collect()
    assert [(row.doc_id, row.text) for row in decoded_rows] == rows
    for row in decoded_rows:
        assert row.token_ids == encoders(ENGLISH)[1].encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    counts = bpe.count_tokens(docs_df, tokens).collect()
    assert [row.n_tokens for row in counts] == [
        len(row.token_ids) for row in decoded_rows
    ]


def test_invalid_token_ids_decode_to_null(spark, tokens):
    ids = [[64], None, [64, None], [-1], [len(tokens)], []]
    encoded_df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(ids, pa.list_(pa.int32()))})
    )
    decoded = [
        row.decoded for row in bpe.decode(encoded_df.coalesce(1), tokens).collect()
    ]
    assert decoded == [b"a", None, None, None, None, b""]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="some byte"):
        read_vocabulary("ranks", str(tmp_path))
