"""Approximate maximum inner product search using an inverted multi-index.

Each vector is assigned to a cell, and cells are stored in shards of bounded size. A query probes
its nearest cells, whose entries are reranked by exact inner product. The number of cells to probe
depends on the data, so it is calibrated against a brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm import arrays
from duewatch.llm.multi_index import Codebooks
from duewatch.llm.tasks import make_batch_udf, prepare_for_python_udf, sample_by_hash
from duewatch.operators.joins import lookup_join
from duewatch.sources.workspace import materialize, materialize_with_metrics

_MAX_CENTROIDS = 256
_ENTRIES_PER_CELL = 16
_QUERIES_PER_TASK = 500
_MIN_SHARD_ROWS = 256
_PROBE_SCHEMA = (
    "vec_id long, vector array<double>, query long, shard long, cells binary"
)
_HIT_SCHEMA = "query long, query_id long, vec_id long, cell long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index whose `entries` have `vec_id`, `vector`, `cell` and `shard` columns.

    With entries ordered by cell, `cell_offsets` gives the start of each cell, and every
    `shard_rows` consecutive entries form a shard. A large cell therefore spans several shards.
    """

    codebooks: Codebooks
    entries: DataFrame
    cell_offsets: np.ndarray
    shard_rows: int


def build_index(
    vectors_df: DataFrame, sample_size: int = 20_000, shard_rows: int = 8192
) -> VectorIndex:
    """Index every valid row of `vectors_df` (`vec_id`, `embedding`).

    Sampling is only used to fit the centroids, on at most `sample_size` vectors. A row is skipped
    if its id is null, or its vector is null, all zeros or has a null or non-finite component.
    Shorter vectors are treated as zero-padded, and rows are deduplicated. Shards have about
    `shard_rows` entries, or fewer if that would leave tasks idle.
    """
    valid_df = _select_valid_vectors(vectors_df)
    num_vectors, max_dimension = valid_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    dimension = max(max_dimension or 0, 2)
    sample = sample_by_hash(valid_df.select("vector"), "vector", sample_size).toArrow()[
        "vector"
    ]
    points = _to_matrix(sample, dimension) if len(sample) else np.zeros((1, dimension))
    max_centroids = min(
        math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(points, max_centroids)

    cell_udf = make_batch_udf(
        lambda v: pa.array(codebooks.cell_of(_to_matrix(v, dimension))), "long"
    )
    entries_df = materialize(
        prepare_for_python_udf(valid_df.distinct()).withColumn(
            "cell", cell_udf("vector")
        )
    )
    cell_sizes = np.zeros(codebooks.cells, np.int64)
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    offsets = arrays.sizes_to_offsets(cell_sizes)
    rows_per_partition = num_vectors // int(
        vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_rows = min(shard_rows, max(rows_per_partition, _MIN_SHARD_ROWS))

    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(
            (offsets[cells] + hashes.to_numpy() % cell_sizes[cells]) // shard_rows
        )

    shard = make_batch_udf(assign_shards, "long")(
        "cell", F.xxhash64("vec_id", "vector")
    )
    return VectorIndex(
        codebooks, entries_df.withColumn("shard", shard), offsets, shard_rows
    )


def estimate_cells_for_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.96,
    trials: int = 200,
) -> int:
    """Estimate how many cells a search must probe to reach the target `recall` at `k`.

    The ground truth comes from a brute-force search over at most `trials` sampled queries.
    """
    sample_df = materialize(
        sample_by_hash(_select_valid_vectors(queries_df), "vec_id", trials)
    )
    ground_truth_df = _search(index, sample_df, k, index.codebooks.cells)
    cells_df = ground_truth_df.groupBy("query").agg(
        F.collect_list("cell").alias("cells")
    )
    cell_ranks = []
    for row in (
        sample_df.withColumn("query", _query_key()).join(cells_df, "query").collect()
    ):
        (query,) = _to_matrix(pa.array([row.vector]), index.codebooks.dimension)
        cell_ranks.extend(
            np.argsort(list(index.codebooks.traverse(query)))[row.cells] + 1
        )
    return (
        int(np.quantile(cell_ranks, recall, method="higher"))
        if cell_ranks
        else index.codebooks.cells
    )


def search(index: VectorIndex, queries_df: DataFrame, k: int, cells: int) -> DataFrame:
    """Return the top `k` entries from each query's nearest `cells` cells.

    The result has columns `query_id`, `rank`, `vec_id` and `score`. Queries follow the same schema
    and validation rules as in `build_index`, and never match their own id. The score is the
    double-precision inner product, with ties broken by the smaller id. More cells are probed if
    there are too few candidates, so a query gets fewer than `k` rows only if the index is
    exhausted.
    """
    return _search(index, _select_valid_vectors(queries_df), k, cells).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    return vectors_df.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _query_key() -> Column:
    return F.xxhash64("vec_id", "vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dimension` components.

    Truncation does not affect scores, as the extra components would be multiplied by zero.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _search(index: VectorIndex, queries_df: DataFrame, k: int, cells: int) -> DataFrame:
    """Find the top `k` per tile (one shard and a slice of its probes), then merge the results."""
    queries_df = queries_df.distinct().withColumn("query", _query_key())
    queries_df, metrics = materialize_with_metrics(queries_df, count=F.count("*"))
    plan_probes = partial(
        _plan_probes, index.codebooks, index.cell_offsets, index.shard_rows, k, cells
    )
    repartitioned_df = queries_df.repartition(metrics["count"] // _QUERIES_PER_TASK + 1)
    probes_df = materialize(repartitioned_df.mapInArrow(plan_probes, _PROBE_SCHEMA))
    # Replicate each shard only as many times as its probe count requires, once per tile.
    num_slices = F.ceil(F.count("*") / index.shard_rows).alias("slices")
    slice_counts_df = materialize(probes_df.groupBy("shard").agg(num_slices))
    probes_df = lookup_join(probes_df, slice_counts_df, ["shard"]).withColumn(
        "slice", F.pmod("query", "slices")
    )
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    entries_df = lookup_join(
        index.entries, slice_counts_df, ["shard"], "inner"
    ).withColumn("slice", slice_ids)
    dimension = index.codebooks.dimension
    probes_df, entries_df = (
        df.drop("slices").groupBy("shard", "slice") for df in (probes_df, entries_df)
    )
    tiles = probes_df.cogroup(entries_df)
    hits_df = tiles.applyInArrow(
        lambda probes, entries: _rerank(probes, entries, dimension, k), _HIT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    return hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _plan_probes(
    codebooks: Codebooks,
    offsets: np.ndarray,
    shard_rows: int,
    k: int,
    cells: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed shard, listing the cells to probe in that shard."""
    cell_sizes = np.diff(offsets)
    first_shard = offsets[:-1] // shard_rows
    shards_per_cell = np.where(
        cell_sizes, (offsets[1:] - 1) // shard_rows - first_shard + 1, 0
    )
    for batch in batches:
        for i, query in enumerate(_to_matrix(batch["vector"], codebooks.dimension)):
            nearest_cells = codebooks.traverse(query)
            probed_cells = list(islice(nearest_cells, cells))
            num_candidates = cell_sizes[probed_cells].sum()
            while (
                num_candidates <= k and (cell := next(nearest_cells, None)) is not None
            ):
                probed_cells.append(cell)
                num_candidates += cell_sizes[cell]
            probed_cells = np.sort(np.array(probed_cells, np.int32))
            shards = arrays.ranges(
                first_shard[probed_cells], shards_per_cell[probed_cells]
            )
            run_offsets = arrays.run_offsets(arrays.flag_run_starts(shards))
            probes = batch.take(np.full(len(run_offsets) - 1, i))
            probes = probes.append_column("shard", pa.array(shards[run_offsets[:-1]]))
            yield probes.append_column(
                "cells",
                arrays.pack(
                    probed_cells.repeat(shards_per_cell[probed_cells]), run_offsets
                ),
            )


def _rerank(probes: pa.Table, entries: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's top `k` entries from the cells it probes in one shard."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    entry_cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    queries = _to_matrix(probes["vector"], dimension)
    probed_cells, offsets = arrays.unpack(probes["cells"], np.int32)
    starts = np.searchsorted(entry_cells, probed_cells)
    ends = np.searchsorted(entry_cells, probed_cells, "right")
    tolerances = (
        1e-15 * dimension * np.abs(vectors).max(initial=0) * np.abs(queries).sum(axis=1)
    )

    hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for i, (query_id, query) in enumerate(zip(probes["vec_id"].to_numpy(), queries)):
        cell_slice = slice(*offsets[i : i + 2])
        candidates = arrays.ranges(
            starts[cell_slice], ends[cell_slice] - starts[cell_slice]
        )
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            approx_scores = vectors.take(candidates, axis=0) @ query
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerances[i]
            ]
        # Sum left to right so identical vectors get identical scores wherever they are stored.
        scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_k = np.lexsort([ids[candidates], -scores])[:k]
        hits.append((np.full(len(top_k), i), candidates[top_k], scores[top_k]))
    probe_indices, entry_indices, hit_scores = map(np.concatenate, zip(*hits))
    query_columns = {
        "query": probes["query"].take(probe_indices),
        "query_id": probes["vec_id"].take(probe_indices),
    }
    return pa.table(
        {
            **query_columns,
            "vec_id": ids[entry_indices],
            "cell": entry_cells[entry_indices],
            "score": hit_scores,
        }
    )
