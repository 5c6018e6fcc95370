"""Candidate verification by exact weighted Jaccard similarity, in tiles of bounded size.

Each candidate row assigns a text (`node`, with its `size` in shingles and its current
`component`) to a `group`. The probes of each group are compared with its members.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.tasks import ScratchTables
from duewatch.llm.weighted_sets import WeightedSets
from duewatch.operators.joins import lookup_join

# Fixed overhead per text in a tile, measured in shingles.
_TEXT_COST = 100
# Smaller slices would take longer to copy than to compare.
_MIN_SLICE_SIZE = 16_000


def union_probes_and_members(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Union probes and members, adding an `is_probe` flag."""
    flagged_members = members.withColumn("is_probe", F.lit(False))
    return probes.withColumn("is_probe", F.lit(True)).unionByName(flagged_members)


def shingle_count_aggregates() -> tuple[Column, Column]:
    """Return probe and member shingle sums, including overhead. An empty side sums to null."""
    is_probe = F.col("is_probe")
    cost = F.col("size") + _TEXT_COST
    return F.sum(F.when(is_probe, cost)), F.sum(F.when(~is_probe, cost))


def verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    threshold: float,
    slice_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Compare each group's probes with its members and return edges between matching components.

    Both sides of a large group are split into slices of about `slice_size` shingles, and a tile
    pairs one slice from each side. Slices shrink if there is too little data to fill every task.
    """
    is_probe, (probe_shingles, member_shingles) = (
        F.col("is_probe"),
        shingle_count_aggregates(),
    )
    candidates, total_shingles = scratch.store_measured(
        candidates, F.zeroifnull(probe_shingles + member_shingles)
    )
    partition_size = total_shingles / int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_size = min(max(partition_size, _MIN_SLICE_SIZE), slice_size)
    slice_counts = candidates.groupBy("group").agg(
        F.ceil(probe_shingles / slice_size).alias("probe_slices"),
        F.ceil(member_shingles / slice_size).alias("member_slices"),
    )
    num_slices = F.when(is_probe, F.col("probe_slices")).otherwise(
        F.col("member_slices")
    )
    num_opposite_slices = F.when(is_probe, F.col("member_slices")).otherwise(
        F.col("probe_slices")
    )
    joined = lookup_join(candidates, slice_counts.dropna(), ["group"], "inner")
    joined = joined.join(texts.select("node", "shared", "keys", "weights"), "node")
    joined = joined.withColumn("own", F.pmod(F.xxhash64("node"), num_slices))
    joined = joined.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), num_opposite_slices - 1))
    )
    tile_coords = F.when(is_probe, F.array("own", "facing")).otherwise(
        F.array("facing", "own")
    )
    tile_id = F.xxhash64("group", tile_coords).alias("tile")
    tiles = joined.select(tile_id, "component", "is_probe", "shared", "keys", "weights")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        partial(_link_tiles, threshold), "node binary, parent binary"
    )


def _link_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    edges = []
    for _, tile in groupby(rows, itemgetter("tile")):
        edges.extend(_link_tile(list(tile), threshold))
        if len(edges) >= 10_000:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _link_tile(tile: list[dict], threshold: float) -> Iterator[dict[str, bytes]]:
    """Yield a spanning forest over the components connected by a tile's similar pairs."""
    sets = WeightedSets(
        [np.frombuffer(row["keys"], np.uint64) for row in tile],
        [np.frombuffer(row["weights"], np.float32) for row in tile],
    )
    index_by_component = {row["component"]: index for index, row in enumerate(tile)}
    labels = np.array([index_by_component[row["component"]] for row in tile])
    is_probe, shared_weight = (
        np.array([row[name] for row in tile]) for name in ("is_probe", "shared")
    )
    for probe in np.flatnonzero(is_probe):
        # The overlap of two texts is bounded by the weight each shares with the rest of the corpus.
        max_overlap = np.minimum(shared_weight, shared_weight[probe])
        can_match = (
            max_overlap / (sets.totals + sets.totals[probe] - max_overlap) >= threshold
        )
        candidates = np.flatnonzero(can_match & ~is_probe & (labels != labels[probe]))
        matched_labels = np.unique(
            labels[candidates[sets.similarity(probe, candidates) >= threshold]]
        )
        for index in matched_labels:
            yield {"node": tile[index]["component"], "parent": tile[probe]["component"]}
        labels[np.isin(labels, matched_labels)] = labels[probe]
