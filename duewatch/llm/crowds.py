"""Split oversized near-duplicate groups (crowds) into subgroups without losing similar pairs.

Most texts in an oversized group are edits of a single text, its centre. Two texts with no edit in
common overlap only in the centre's shingles. If one has too few of these to match the centre, it
can't match the other either, unless the other has a lower total weight than the centre. A probe
therefore only needs to be compared with

- members that share one of its shingles that is not in the centre,
- members with a lower total weight than the centre, and
- all members if it is close to the centre, in which case it is usually already linked to it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm import arrays
from duewatch.llm.tasks import ScratchTables, make_batch_udf
from duewatch.llm.tiles import shingle_count_aggregates
from duewatch.operators.joins import lookup_join

_CENTRE_DIFF_SCHEMA = "is_close boolean, is_light boolean, edits array<long>"
# Allow for floating-point error in the sums, so that borderline pairs are still compared.
_TOLERANCE = 1e-9


def split_crowds(
    candidates: DataFrame,
    texts: DataFrame,
    threshold: float,
    capacity: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Regroup `candidates` so that `verify_candidates` finds the same links at a lower cost.

    Each `group` must be the `node` of one of the `texts`, which serves as its centre. A group is
    not split if it has no more pairs than one tile, or if splitting would not reduce its cost.
    """
    probe_size, member_size = shingle_count_aggregates()
    is_oversized = (probe_size / capacity * member_size > capacity).alias("is_crowd")
    groups = candidates.groupBy("group").agg(
        _tiling_cost(capacity).alias("whole_cost"), is_oversized
    )
    large_groups, count = scratch.store_measured(
        groups.filter("is_crowd"), F.count("*")
    )
    if not count:
        return candidates

    subgroups = scratch.store(
        _parts(
            scratch.store(
                _compute_centre_diffs(candidates, large_groups, texts, threshold)
            )
        )
    )
    costs = subgroups.groupBy("group", "part").agg(_tiling_cost(capacity).alias("cost"))
    costs = costs.groupBy("group").agg(F.zeroifnull(F.sum("cost")).alias("cost"))
    groups_to_split = scratch.store(
        costs.join(large_groups, "group").filter("cost < whole_cost")
    )
    split = lookup_join(subgroups, groups_to_split, ["group"], "left_semi")
    unsplit = lookup_join(candidates, groups_to_split, ["group"], "left_anti")
    candidates = split.unionByName(unsplit, allowMissingColumns=True)
    return candidates.withColumn("group", F.xxhash64("group", "part")).drop("part")


def _tiling_cost(capacity: int) -> Column:
    """Count the shingles across a group's tiles. Each side is replicated per slice of the other."""
    probe_size, member_size = (
        count.cast("double") for count in shingle_count_aggregates()
    )
    return probe_size * F.ceil(member_size / capacity) + member_size * F.ceil(
        probe_size / capacity
    )


def _compute_centre_diffs(
    candidates: DataFrame, large_groups: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidates in oversized groups, each with its diff against the group's centre."""
    texts = texts.select("node", "keys", "weights")
    centres = texts.toDF("group", "centre_keys", "centre_weights").join(
        large_groups, "group", "semi"
    )
    joined = lookup_join(candidates, large_groups, ["group"], "left_semi").join(
        texts, "node"
    )
    joined = lookup_join(joined, centres, ["group"], "inner", keys_like=candidates)
    compare_udf = make_batch_udf(
        partial(_compare_with_centre, threshold), _CENTRE_DIFF_SCHEMA
    )
    centre_diff = compare_udf("keys", "weights", "centre_keys", "centre_weights")
    return joined.withColumn("departure", centre_diff).select(
        *candidates.columns, "departure.*"
    )


def _parts(centre_diffs: DataFrame) -> DataFrame:
    """Replicate each candidate into every subgroup (`part`) in which it must be compared."""
    diff_cols = ("is_close", "is_light", "edits")
    edits = centre_diffs.withColumn("edit", F.explode("edits")).drop(*diff_cols)
    # Key each shingle by the nodes containing it, so the shingles of one edit share a subgroup.
    subgroup_id = F.bit_xor(F.xxhash64("node", "is_probe")).alias("part")
    spans_components = (F.min("component") != F.max("component")).alias("is_divided")
    shared = (
        edits.groupBy("group", "edit")
        .agg(subgroup_id, spans_components)
        .filter("is_divided")
    )
    by_edit = lookup_join(edits, shared, ["group", "edit"], "inner").drop(
        "edit", "is_divided"
    )
    with_light = centre_diffs.filter("is_probe OR is_light").withColumn(
        "part", F.lit(0)
    )
    with_close = centre_diffs.filter("is_close OR NOT is_probe").withColumn(
        "part", F.lit(1)
    )
    return by_edit.distinct().unionByName(with_light.union(with_close).drop(*diff_cols))


def _compare_with_centre(
    threshold: float,
    packed_keys: pa.Array,
    packed_weights: pa.Array,
    centre_keys: pa.Array,
    centre_weights: pa.Array,
) -> pa.Array:
    keys, offsets = arrays.unpack(packed_keys, np.uint64)
    weights, _ = arrays.unpack(packed_weights, np.float32)
    is_edit = np.empty(len(keys), bool)
    for start, end, packed in zip(offsets, offsets[1:], centre_keys.to_pylist()):
        row_keys = keys[start:end]
        centre = np.frombuffer(packed, np.uint64)
        is_edit[start:end] = (
            centre.take(np.searchsorted(centre, row_keys), mode="clip") != row_keys
        )
    total = arrays.row_sums(weights, offsets)
    overlap = arrays.row_sums(weights * ~is_edit, offsets)
    centre_total = arrays.row_sums(*arrays.unpack(centre_weights, np.float32))
    return arrays.struct_array(
        is_close=overlap / (total + centre_total - overlap) >= threshold - _TOLERANCE,
        is_light=total < centre_total,
        edits=arrays.list_array(
            keys[is_edit].view(np.int64), arrays.sizes_to_offsets(is_edit)[offsets]
        ),
    )
