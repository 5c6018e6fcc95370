"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

1. Shingles are weighted by TF-IDF to down-weight boilerplate. A text is pruned if its unique
   shingles carry too much weight for it to reach the threshold, and texts with identical shingles
   are deduplicated into a single node.
2. Locality-sensitive hashing (LSH) on bands of consistent weighted samples buckets similar texts.
3. Each text is compared with its leader, the most representative text it shares a bucket with.
   This links a group of duplicates of any size with one comparison per member.
4. If a bucket still spans several clusters, the texts outside its leader's cluster are compared
   with its members, so no candidate pair is missed. In oversized groups, exact bounds prune the
   candidates first.

Every candidate pair is verified by exact weighted Jaccard similarity, in tiles of bounded size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from duewatch.llm import arrays
from duewatch.llm.blocks import BLOCK_BYTES, Blocks
from duewatch.llm.crowds import split_crowds
from duewatch.llm.fingerprints import mix, window_hashes, window_starts
from duewatch.llm.tasks import ScratchTables, make_batch_udf, prepare_for_python_udf
from duewatch.llm.tiles import union_probes_and_members, verify_candidates
from duewatch.llm.weighted_sets import compute_band_keys, compute_weighted_minhash
from duewatch.llm.words import Words
from duewatch.operators.graph import connected_components, resolve_roots
from duewatch.operators.joins import lookup_join
from duewatch.sources.workspace import materialize

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, node binary, rarity double, shared double, size long, "
    "keys binary, weights binary"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle found in `df` of `N` documents has weight `tf * (1 + ln((N + s) / (df + s)))`, where
    `s` is `1 + smoothing * N`, so only shingles as common as boilerplate are down-weighted. Without
    smoothing, the text that duplicates share would weigh less than their edits, and the gap would
    grow with the number of duplicates.

    With the default bands, the false negative rate is 1 in 2,800 for a pair at the threshold and
    1 in 57 million at similarity 0.9. `block_bytes` and `tile_shingles` only affect task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    smoothing: float = 0.01
    bands: int = 20
    samples_per_band: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 400_000


def near_duplicate_classes(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `class_id` and `class_size` for every row of `docs`.

    A class is a connected component of similar texts, identified by its smallest `doc_id`. Shingles
    are case-insensitive word n-grams. A text that is too short is padded to one shingle, so null
    and empty texts form one class. Repeated rows are treated like any other duplicates. `class_id`
    is null only if all ids in the class are null. Extra columns are ignored.
    """
    return _assign_classes(docs, settings).select(
        "row.doc_id", F.col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each class of `near_duplicate_classes`."""
    # Make the name longer than every input column name to avoid a collision.
    key_col = "_" * (max(map(len, docs.columns)) + 1)
    canonical_df = (
        _assign_classes(docs, settings)
        .filter("row = keeper")
        .select(F.col("row").alias(key_col))
    )
    keyed_df = docs.withColumn(key_col, _row_key(F.xxhash64("text")))
    return (
        keyed_df.join(canonical_df, [key_col], "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _row_key(text_hash: Column) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts null ids last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash.alias("text")
    )


def _assign_classes(docs: DataFrame, settings: MinHash) -> DataFrame:
    hashed_df = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    blocks = Blocks(hashed_df, settings.block_bytes)
    profiles_df = blocks.with_counts(
        partial(_extract_shingles, settings.shingle_words),
        partial(_build_weighted_profiles, settings, blocks.documents),
        _PROFILE_SCHEMA,
    )
    with ScratchTables() as scratch:
        profiles_df = scratch.store(profiles_df)
        nodes_df = profiles_df.filter(F.isnotnull("node")).drop("doc_id", "text_hash")
        buckets = make_batch_udf(
            partial(_compute_lsh_buckets, settings), "array<long>"
        )("keys", "weights")
        nodes_df = prepare_for_python_udf(nodes_df.dropDuplicates(["node"])).withColumn(
            "buckets", buckets
        )
        components_df = _find_components(scratch.store(nodes_df), settings, scratch)

        keyed_df = profiles_df.select("node", _row_key(F.col("text_hash")).alias("row"))
        clustered_df = scratch.store(
            _relabel(keyed_df.filter(F.isnotnull("node")), "node", components_df)
        )
        classes_df = clustered_df.groupBy("node").agg(
            F.min("row").alias("keeper"), F.count("*").alias("class_size")
        )
        clustered_df = lookup_join(
            clustered_df, scratch.store(classes_df), ["node"], "inner"
        ).drop("node")
        singletons_df = keyed_df.filter(F.isnull("node")).select(
            "row", F.col("row").alias("keeper"), F.lit(1)
        )
        return materialize(clustered_df.union(singletons_df))


def _find_components(
    texts: DataFrame, settings: MinHash, scratch: ScratchTables
) -> DataFrame:
    """Return the connected `component` of each `node` that shares an LSH bucket with another."""
    threshold = settings.threshold
    tile_capacity = settings.tile_shingles
    rank = F.struct("rarity", "node").alias("rank")
    members_df = texts.select(
        "node", "size", rank, F.explode("buckets").alias("bucket")
    )
    leaders_df = members_df.groupBy("bucket").agg(
        F.min("rank").alias("leader"), F.count("*").alias("n")
    )
    leaders_df = scratch.store(leaders_df.filter("n > 1").drop("n"))
    members_df = scratch.store(
        lookup_join(members_df.drop("rank"), leaders_df, ["bucket"], "inner")
    )

    followers_df = members_df.groupBy("node", "size").agg(
        F.min("leader")["node"].alias("group")
    )
    followers_df = followers_df.filter("node != group")
    leader_profiles_df = texts.join(
        followers_df.select(F.col("group").alias("node")).distinct(), "node"
    )
    probes_df = leader_profiles_df.select("node", "size", F.col("node").alias("group"))
    candidates_df = union_probes_and_members(probes_df, followers_df).withColumn(
        "component", F.col("node")
    )
    edges_df = scratch.store(
        verify_candidates(candidates_df, texts, threshold, tile_capacity, scratch)
    )
    # A leader always ranks before its followers, so these edges form a forest.
    roots_df = scratch.store(resolve_roots(edges_df).select("node", "root"))

    members_df = members_df.withColumns(
        {"component": F.col("node"), "group": F.col("leader.node")}
    )
    members_df = _relabel(
        _relabel(members_df.drop("leader"), "component", roots_df), "group", roots_df
    )
    is_unmatched = F.col("component") != F.col("group")
    members_df, num_unmatched = scratch.store_measured(
        members_df, F.count_if(is_unmatched)
    )
    components_df = members_df.select("node", "component").distinct()
    if num_unmatched:
        mixed_buckets_df = scratch.store(
            members_df.filter(is_unmatched).select("bucket").distinct()
        )
        mixed_members_df = (
            lookup_join(members_df, mixed_buckets_df, ["bucket"], "left_semi")
            .drop("bucket")
            .distinct()
        )
        candidates_df = scratch.store(
            union_probes_and_members(
                mixed_members_df.filter(is_unmatched), mixed_members_df
            )
        )
        candidates_df = split_crowds(
            candidates_df, texts, threshold, tile_capacity, scratch
        )
        edges_df = verify_candidates(
            candidates_df, texts, threshold, tile_capacity, scratch
        )
        merged_df = scratch.store(connected_components(edges_df))
        components_df = _relabel(components_df, "component", merged_df)
    return scratch.store(components_df)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` through the two-column lookup table `labels`, keeping unmatched values."""
    joined_df = lookup_join(df, labels.toDF(column, "label"), [column])
    return joined_df.withColumn(column, F.coalesce("label", column)).select(df.columns)


def _extract_shingles(width: int, docs: pa.Table) -> tuple[tuple, np.ndarray]:
    """Extract each text's sorted distinct shingle hashes, their counts and per-text offsets."""
    words = Words.of(pc.utf8_lower(docs["text"]))
    pad_sizes = np.maximum(width - np.diff(words.offsets), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_sizes), 0)
    padded_offsets = words.offsets + arrays.sizes_to_offsets(pad_sizes)
    keys = mix(
        window_hashes(hashes, width)[
            np.flatnonzero(window_starts(padded_offsets, width))
        ]
    )
    offsets = arrays.sizes_to_offsets(np.diff(padded_offsets) - width + 1)
    for doc_keys in np.split(keys, offsets[1:-1]):
        doc_keys.sort()
    run_offsets = arrays.run_offsets(
        arrays.flag_run_starts(keys, arrays.row_indices(offsets))
    )
    keys = keys[run_offsets[:-1]]
    return (keys, np.diff(run_offsets), np.searchsorted(run_offsets, offsets)), keys


def _build_weighted_profiles(
    settings: MinHash,
    documents: int,
    _: int,
    docs: pa.Table,
    shingles: tuple,
    holders: np.ndarray,
) -> pa.Table:
    """Build a TF-IDF profile for each text.

    `documents` is the corpus size and `holders` is each shingle's document frequency. Only texts
    that can reach the similarity threshold get a `node` and keep their shingles.
    """
    keys, counts, offsets = shingles
    prior = 1 + settings.smoothing * documents
    weights = (counts * (1 + np.log((documents + prior) / (holders + prior)))).astype(
        np.float32
    )
    total_weight = arrays.row_sums(weights, offsets)
    shared_weight = arrays.row_sums(weights * (holders > 1), offsets)
    sizes = np.diff(offsets) * (shared_weight / total_weight >= settings.threshold)
    nodes = [
        (
            xxh3_128_digest(keys[start:end].tobytes() + counts[start:end].tobytes())
            if size
            else None
        )
        for start, end, size in zip(offsets, offsets[1:], sizes)
    ]
    retained_indices = arrays.ranges(offsets[:-1], sizes)
    # Rarity is inversely proportional to cosine similarity with the whole corpus, so an original
    # ranks before its edited, truncated or extended copies.
    l2_norm = np.sqrt(arrays.row_sums(counts**2, offsets))
    rarity = l2_norm / arrays.row_sums(counts * holders, offsets)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": pc.struct_field(docs["rest"], "text_hash"),
            "node": pa.array(nodes, pa.binary()),
            "rarity": rarity,
            "shared": shared_weight,
            "size": sizes,
            "keys": arrays.pack(keys[retained_indices], arrays.sizes_to_offsets(sizes)),
            "weights": arrays.pack(
                weights[retained_indices], arrays.sizes_to_offsets(sizes)
            ),
        }
    )


def _compute_lsh_buckets(
    settings: MinHash, packed_keys: pa.Array, packed_weights: pa.Array
) -> pa.Array:
    keys, offsets = arrays.unpack(packed_keys, np.uint64)
    weights, _ = arrays.unpack(packed_weights, np.float32)
    num_samples = settings.bands * settings.samples_per_band
    buckets = [
        compute_band_keys(
            compute_weighted_minhash(keys[start:end], weights[start:end], num_samples),
            settings.bands,
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array(buckets, pa.list_(pa.int64()))
