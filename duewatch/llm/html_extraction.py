"""Extract the main content of a web page with a conditional random field over its leaf blocks.

Each block's features cover its enclosing tags and page parts, its own text, and its container's
share of the page's prose. Viterbi decoding then labels all blocks jointly.
"""

import zlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duewatch.llm import arrays
from duewatch.llm.crf import EXAMPLES_TYPE, ChainModel, Chains
from duewatch.llm.html_blocks import Block, parse_leaf_blocks
from duewatch.llm.html_features import extract_block_features
from duewatch.llm.learning import SparseRows
from duewatch.llm.page_layouts import labelled_page
from duewatch.llm.tasks import (
    make_batch_udf,
    prepare_for_python_udf,
    sample_by_hash,
    sanitise_text,
)

_FEATURE_SLOTS = 2**16


def generate_layout_examples(spark: SparkSession, count: int = 1200) -> DataFrame:
    """Generate labelled pages in common layouts, to replace or supplement real training data."""
    html, main_blocks = zip(*map(labelled_page, range(count)))
    return spark.createDataFrame(pa.table({"html": html, "main_blocks": main_blocks}))


def train_block_model(labelled: DataFrame, max_examples: int = 2000) -> ChainModel:
    """Train the block labeller on at most `max_examples` block sequences sampled across pages.

    `labelled` has each page's `html` and, in `main_blocks`, the texts of the blocks that belong
    to the article. Rows with a null in either column are ignored.
    """
    pages = labelled.dropna(subset=["html", "main_blocks"])
    pages = pages.select(sanitise_text("html").alias("html"), "main_blocks")
    examples = make_batch_udf(_build_examples, EXAMPLES_TYPE)("html", "main_blocks")
    sample = sample_by_hash(pages, "html", max_examples).select(examples)
    return ChainModel.fit_examples(
        sample, _FEATURE_SLOTS, max_examples, penalty=2e-5, steps=100
    )


def extract_main_text(
    pages: DataFrame, model: ChainModel, separator: str = " "
) -> DataFrame:
    """Add or replace the `text` column with the article blocks extracted from the full `html`.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if the page is null, is empty or has no article. Malformed markup is parsed on a best-effort
    basis. Rows are processed independently, so duplicates and nulls in other columns are preserved.
    """
    extract_udf = make_batch_udf(partial(_extract_batch, model, separator), "string")
    return prepare_for_python_udf(pages).withColumn(
        "text", extract_udf(sanitise_text("html"))
    )


def _build_examples(html: pa.Array, main_blocks: pa.Array) -> pa.Array:
    pages = [parse_leaf_blocks(page) for page in html.to_pylist()]
    articles = [
        {" ".join(text.split()) for text in texts if text}
        for texts in main_blocks.to_pylist()
    ]
    labels = [
        block.text in article
        for blocks, article in zip(pages, articles)
        for block in blocks
    ]
    return _build_chains(pages).examples(np.array(labels, int))


def _extract_batch(model: ChainModel, separator: str, html: pa.Array) -> pa.Array:
    pages = [parse_leaf_blocks(page) for page in html.to_pylist()]
    is_content = iter(model.decode(_build_chains(pages)))
    texts = [
        separator.join(block.text for block in page if next(is_content))
        for page in pages
    ]
    return pa.array(texts, pa.string())


def _build_chains(pages: Sequence[Sequence[Block]]) -> Chains:
    features = [names for page in pages for names in extract_block_features(page)]
    index_by_name = {
        name: zlib.crc32(name.encode()) % _FEATURE_SLOTS
        for name in set().union(*features)
    }
    rows = SparseRows.from_sets(
        [list(map(index_by_name.get, names)) for names in features]
    )
    return Chains(rows, arrays.sizes_to_offsets([len(page) for page in pages]))
