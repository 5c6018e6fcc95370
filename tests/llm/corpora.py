"""Small test corpora. All texts, including the junk samples, are synthetic."""

from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "mé", "ni", "ßu", "語", "tor"], repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 34 ?!",
    "null\x00byte\x1cseparator\xa0no break\x85",
    "é́ 👩‍👩‍👧 \U0010ffff 漢字かな",
    "x" * 30_000,
    "ab " * 5000,
    "line\n" * 3000,
]


def prose(rng: Random, num_words: int) -> str:
    """Generate `num_words` words of random text, split into sentences and paragraphs."""
    words = rng.choices(WORDS, k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" ,.\n")
        + "."
    )


def generate_junk_text(rng: Random, num_words: int) -> str:
    """Generate low-quality text: a navigation menu, symbol spam, all caps or repeated words."""
    words = rng.choices(WORDS, k=num_words)
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(" ".join([word] * 4) for word in words[: num_words // 4 + 1]),
        ]
    )


def generate_overlapping_texts(
    seed: int, num_texts: int, words_per_passage: int
) -> list[str]:
    """Generate texts that share full and partial passages, including exact duplicates.

    One passage appears in about a third of the texts.
    """
    rng = Random(seed)
    passages = [prose(rng, words_per_passage).split() for _ in range(6)]
    texts = []
    for _ in range(num_texts):
        words = prose(rng, rng.randrange(1, words_per_passage)).split()
        for passage in rng.sample(passages, 2):
            start, end = sorted(rng.choices(range(words_per_passage + 1), k=2))
            words += passage[start:end] + rng.choices(WORDS, k=rng.randrange(3))
        words += passages[0] * (rng.random() < 1 / 3)
        texts.append(
            rng.choice(texts) if texts and rng.random() < 0.1 else " ".join(words)
        )
    return texts


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(2)


def with_colliding_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*column_names, "a.b")})


def write_corpus(
    corpus_dir: Path, texts, quality_labels=(), pages=(), vectors=()
) -> str:
    """Write the corpus tables as Parquet with zero-based row IDs, and return the directory."""

    def write_table(name: str, id_column: str, **columns: pa.Array) -> None:
        ids = pa.array(range(len(next(iter(columns.values())))), pa.int64())
        pq.write_table(
            pa.table({id_column: ids, **columns}), corpus_dir / f"{name}.parquet"
        )

    write_table(
        "documents",
        "doc_id",
        text=pa.array(texts, pa.string()),
        lang=pa.array(
            [None if n % 7 == 3 else "xx" for n in range(len(texts))], pa.string()
        ),
        source=pa.nulls(len(texts), pa.string()),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )
    write_table("labels", "doc_id", quality=pa.array(quality_labels, pa.int32()))
    urls = pa.nulls(len(pages), pa.string())
    write_table("pages", "page_id", url=urls, html=pa.array(pages, pa.string()))
    write_table(
        "embeddings", "vec_id", embedding=pa.array(vectors, pa.list_(pa.float32()))
    )
    return str(corpus_dir)
