"""Graph algorithms whose iteration count is logarithmic in the size of the graph.

Each iteration is materialized to shared storage, which truncates lineage and survives executor
loss.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.operators.joins import lookup_join
from duewatch.operators.skew import fits_broadcast_threshold
from duewatch.sources.workspace import materialize, materialize_with_metrics

_JUMPS_IF_SMALL = 5
# `reachable` takes fewer hops per iteration because each one costs two joins.
_REACH_IF_SMALL = 3


def resolve_roots(links: DataFrame) -> DataFrame:
    """Return the `root`, `depth` and `cyclic` flag for each `node` that has a `parent`.

    A node without a row in `links` is a root. If a path leads into a cycle, the cycle's smallest
    node is used as the root and `cyclic` is true.
    """
    resolved, cyclic_nodes = _run_pointer_jumping(links)
    acyclic_nodes = resolved.withColumn("cyclic", F.lit(False))
    if cyclic_nodes is None:
        return acyclic_nodes
    # Only the smallest node of a cycle is its own smallest reachable node.
    is_root = F.col("node") == F.col("smallest")
    roots = cyclic_nodes.filter(is_root).select(
        "node", F.col("node").alias("root"), F.lit(0)
    )
    descendants, _ = _run_pointer_jumping(cyclic_nodes.filter(~is_root))
    return acyclic_nodes.union(
        descendants.union(roots).withColumn("cyclic", F.lit(True))
    )


def reachable(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return every `node` reachable from `starts` through `links`, including the start nodes.

    Each node has at most one outgoing link. Every iteration at least doubles the number of hops
    that a link spans.
    """
    links = links.toDF("node", "target")
    visited, prev_metrics = materialize_with_metrics(
        starts.toDF("node").distinct(), count=F.count("*")
    )
    while True:
        hops = _REACH_IF_SMALL if fits_broadcast_threshold(links) else 1
        visited, metrics = materialize_with_metrics(
            _find_nodes_within(visited, links, hops), count=F.count("*")
        )
        if metrics == prev_metrics:
            return visited
        links, link_metrics = materialize_with_metrics(
            _extend_links(links, hops), count=F.count("*")
        )
        if not link_metrics["count"]:
            return visited
        prev_metrics = metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with a `component`, identified by a member node.

    Each iteration contracts every node into the neighbour that ranks first in a new pseudo-random
    order, which shrinks any graph by a constant fraction. See Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020.
    """
    edges = edges.toDF("node", "other")
    contractions: list[DataFrame] = []
    while True:
        edges, metrics = materialize_with_metrics(
            _simplify_edges(edges), count=F.count("*")
        )
        if contractions and not metrics["count"]:
            break
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        materialized = edges
        for endpoint in ("node", "other"):
            edges = lookup_join(
                edges,
                leaders.toDF(endpoint, "leader"),
                [endpoint],
                "inner",
                keys_like=materialized,
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)

    components = contractions.pop()
    for leaders in reversed(contractions):
        joined = lookup_join(leaders, components.toDF("leader", "later"), ["leader"])
        components = joined.select("node", F.coalesce("later", "leader"))
    return components.toDF("node", "component")


def _find_nodes_within(nodes: DataFrame, links: DataFrame, max_hops: int) -> DataFrame:
    """Return every `node` within `max_hops` links of any of `nodes`."""
    hop_columns = [f"stop_{hop}" for hop in range(max_hops + 1)]
    paths = nodes.toDF(hop_columns[0])
    for src, dst in pairwise(hop_columns):
        paths = paths.join(links.toDF(src, dst), src, "left")
        paths = paths.withColumn(dst, F.coalesce(dst, src))
    return paths.select(F.explode(F.array(*hop_columns)).alias("node")).distinct()


def _extend_links(links: DataFrame, hops: int) -> DataFrame:
    """Extend each link by `hops` more hops, dropping paths that end sooner and self-loops."""
    extended = links
    for _ in range(hops):
        joined = lookup_join(
            extended, links.toDF("target", "beyond"), ["target"], "inner"
        )
        extended = joined.select("node", F.col("beyond").alias("target"))
    return extended.filter(F.col("node") != F.col("target"))


def _run_pointer_jumping(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Advance each node's pointer until it reaches a root or a cycle is detected.

    Return the resolved nodes and the nodes that lead into a cycle (None if there are none).
    """
    active = materialize(
        links.select(
            "node",
            "parent",
            F.col("parent").alias("target"),
            F.lit(1).alias("depth"),
            F.col("parent").alias("smallest"),
            F.lit(False).alias("arrived"),
        )
    )
    pointers, resolved_dfs = active, []
    while True:
        if not fits_broadcast_threshold(pointers):
            # Future targets are a subset of the current ones, so prune the lookup table to those.
            targets = active.select(F.col("target").alias("node")).distinct()
            pointers = materialize(pointers.join(targets, "node", "left_semi"))
        advanced = active.withColumn("smallest_before", F.col("smallest"))
        # A broadcast join needs no shuffle, so several jumps fit into one iteration.
        for _ in range(_JUMPS_IF_SMALL if fits_broadcast_threshold(pointers) else 1):
            advanced = _advance_pointers(advanced, pointers)
        advanced, metrics = materialize_with_metrics(
            advanced,
            moving=F.count_if(~F.col("arrived")),
            progress=F.count_if(
                F.col("arrived") | (F.col("smallest") < F.col("smallest_before"))
            ),
        )
        advanced = advanced.drop("smallest_before")
        resolved_dfs.append(
            advanced.filter("arrived").select("node", "target", "depth")
        )
        active = advanced.filter(~F.col("arrived"))
        if not (metrics["moving"] and metrics["progress"]):
            resolved = reduce(DataFrame.union, resolved_dfs).withColumnRenamed(
                "target", "root"
            )
            return resolved, active if metrics["moving"] else None
        pointers = advanced.unionByName(pointers.filter("arrived"))


def _advance_pointers(active: DataFrame, pointers: DataFrame) -> DataFrame:
    """Point each node at its target's target. A target missing from `pointers` is a root."""
    next_pointer = F.struct("target", "depth", "smallest", "arrived").alias("onward")
    joined = lookup_join(
        active, pointers.select(F.col("node").alias("target"), next_pointer), ["target"]
    )
    updates = {
        "target": F.coalesce("onward.target", "target"),
        # Depth can overflow only for nodes that lead into a cycle, where it is never used.
        "depth": F.try_add("depth", F.zeroifnull("onward.depth")),
        "smallest": F.least("smallest", "onward.smallest"),
        "arrived": F.coalesce("onward.arrived", F.lit(True)),
    }
    return joined.withColumns(updates).drop("onward")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node", "other")
    normalized = edges.select(F.least(*endpoints), F.greatest(*endpoints)).toDF(
        *endpoints
    )
    return normalized.filter(F.col("node") != F.col("other")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader` from itself and its neighbours by lowest seeded hash."""
    rank = {
        name: F.xxhash64(name, F.lit(seed)) for name in ("node", "other", "candidate")
    }
    min_endpoint = F.when(rank["node"] < rank["other"], F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(F.explode(F.array("node", "other")), min_endpoint).toDF(
        "node", "candidate"
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", rank["candidate"]).alias("leader")
    )
