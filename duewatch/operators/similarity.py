"""Name similarity joins that use signature-based blocking to avoid comparing all pairs.

Names are bucketed so that any two similar names share at least one bucket. Company names often
share long suffixes such as "Logistik GmbH", which produces oversized buckets. These are neither
skipped nor compared pairwise: their names are rebucketed with longer signatures for as long as
that is cheaper than comparing them. The results are exact.
"""

import math
from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.money import integer_divide
from duewatch.operators.joins import balanced_join, lookup_join
from duewatch.sources.workspace import materialize, materialize_with_metrics

# Creating one more bucket entry costs about as much as this many comparisons.
_MAX_COMPARISONS_PER_ENTRY = 8
# Rank only the most frequent trigrams, to bound the size of the broadcast table.
_MAX_RANKED_TRIGRAMS = 100_000
_CODE_POINT_BITS = 21


def edit_distance_self_join(names: DataFrame, max_edits: int) -> DataFrame:
    """Return `name_a`, `name_b` and `distance` once per pair of distinct names within `max_edits`.

    If the shorter name is split into `max_edits + 1` segments, one of them occurs in the longer
    name at nearly the same offset. Removing it from both leaves strings that are again within
    `max_edits`. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012.
    """
    num_segments = max_edits + 1

    def rebucket(entries: DataFrame, depth: int) -> DataFrame:
        segment = F.col("piece")
        length_diff = F.col("excess")
        remainder = F.col("rest")
        edit_budget = max_edits - segment
        shifts = F.sequence(
            F.greatest(-segment, length_diff - edit_budget),
            F.least(segment, length_diff + edit_budget),
        )
        base_length = F.length(remainder) - length_diff
        offset = integer_divide(base_length * segment, num_segments)
        width = integer_divide(base_length * (segment + 1), num_segments) - offset
        start = F.greatest(offset + F.col("shift"), F.lit(0))
        fanout = F.when(
            base_length - width >= num_segments, float(num_segments ** (depth + 1))
        ).otherwise(math.inf)
        return (
            entries.withColumn(
                "piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
            )
            .withColumn(
                "shift",
                F.explode(F.when(F.col("is_left"), F.lit([0])).otherwise(shifts)),
            )
            .select(
                "is_left",
                "name",
                "excess",
                F.xxhash64(
                    "bucket", segment, F.substr(remainder, start + 1, width)
                ).alias("bucket"),
                F.concat(
                    F.left(remainder, start), F.substr(remainder, start + width + 1)
                ).alias("rest"),
                fanout.alias("growth"),
            )
        )

    # Emit each name once as the shorter side, and once per length difference as the longer side.
    roles = [(True, 0), *((False, length_diff) for length_diff in range(num_segments))]
    role_structs = [
        F.struct(F.lit(is_left).alias("is_left"), F.lit(diff).alias("excess"))
        for is_left, diff in roles
    ]
    entries = materialize(names.select("name").distinct()).select(
        "name", F.inline(F.array(*role_structs))
    )
    shorter_length = F.length("name") - F.col("excess")
    entries = entries.withColumns({"rest": F.col("name"), "bucket": shorter_length})
    pairs = _generate_candidate_pairs(entries, rebucket, ["name", "excess"])
    name_a = F.col("left.name")
    name_b = F.col("right.name")
    return (
        pairs.filter((F.col("right.excess") > 0) | (name_a < name_b))
        .select(name_a, name_b, F.levenshtein(name_a, name_b, max_edits))
        .toDF("name_a", "name_b", "distance")
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def trigram_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return `left_name`, `right_name` and `similarity` for pairs at or above `threshold`.

    The score is the Jaccard similarity of the trigram sets. Candidates come from prefix filtering:
    a match can lack only a bounded number of a name's trigrams, so with trigrams sorted by
    ascending frequency, the first shared ones appear early in both and serve as the signature.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    all_names = left.select("name", F.lit(True)).union(
        right.select("name", F.lit(False))
    )
    tokenized = materialize(
        _with_trigrams(all_names.toDF("name", "is_left").distinct())
    )
    pairs = materialize(
        _find_trigram_candidate_pairs(
            materialize(_sort_trigrams_by_frequency(tokenized)), threshold
        )
    )

    joined = pairs
    for side in ("left", "right"):
        names = tokenized.select("id", "name", "trigrams").toDF(
            side, f"{side}_name", f"{side}_set"
        )
        joined = lookup_join(joined, names, [side], "inner", keys_like=pairs)
    overlap = F.size(F.array_intersect("left_set", "right_set"))
    similarity = overlap / (F.size("left_set") + F.size("right_set") - overlap)
    scored = joined.select("left_name", "right_name", similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= threshold)


def _find_trigram_candidate_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return candidate ID pairs (`left`, `right`): all matches plus a few false positives.

    Entries carry a name's ID instead of its trigrams, since a long name has both many entries and
    many trigrams.
    """
    size = F.size("trigrams")
    max_skips = (size - F.ceil(size * F.lit(Decimal(str(threshold))))).cast("int")

    def rebucket(entries: DataFrame, depth: int) -> DataFrame:
        if depth > 1:
            entry_list = F.collect_list(F.struct("bucket", "skipped", "growth")).alias(
                "entries"
            )
            entries = entries.groupBy("id").agg(entry_list).join(names, "id")
            entries = entries.select("*", F.inline("entries"))
        # `skipped` counts trigrams assumed not to be shared. `trigram` is null past the array end.
        skips = F.sequence("skipped", F.least(max_skips, size - depth + 1))
        trigram = F.get("trigrams", F.col("skipped") + depth - 1)
        fanout = F.col("growth") * (max_skips + depth + 1) / (depth + 1)
        return entries.withColumn("skipped", F.explode(skips)).select(
            "is_left",
            "id",
            "mask",
            "skipped",
            size.alias("size"),
            F.xxhash64("bucket", trigram).alias("bucket"),
            F.when(trigram.isNotNull(), fanout).otherwise(math.inf).alias("growth"),
        )

    initial_entries = names.withColumns(
        {"bucket": F.lit(0), "skipped": F.lit(0), "growth": max_skips + 1.0}
    )
    pairs = _generate_candidate_pairs(
        initial_entries, rebucket, ["id", "size", "skipped", "mask"]
    )
    candidates = pairs.filter(
        _similarity_upper_bound(F.col("left"), F.col("right")) >= threshold
    )
    return candidates.select("left.id", "right.id").toDF("left", "right").distinct()


def _similarity_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on two entries' Jaccard similarity from their skips and bitmasks.

    Each bit that differs between the masks implies a trigram found in only one of the names.
    """
    total_size = a["size"] + b["size"]
    min_mismatches = F.bit_count(a["mask"].bitwiseXOR(b["mask"]))
    max_overlap = F.least(
        a["size"] - a["skipped"],
        b["size"] - b["skipped"],
        (total_size - min_mismatches) / 2,
    )
    return max_overlap / (total_size - max_overlap)


def _generate_candidate_pairs(
    entries: DataFrame,
    rebucket: Callable[[DataFrame, int], DataFrame],
    payload: list[str],
) -> DataFrame:
    """Pair entries from opposite sides that share a final bucket, as `left` and `right` structs.

    `rebucket` assigns entries to more selective buckets. It also sets `growth`: the name's
    estimated entry count after one more round, or infinity if it can't be rebucketed again.
    """
    final_dfs = []
    for depth in count(1):
        entries = rebucket(entries, depth)
        pair_count = F.count_if("is_left").cast("double") * F.count_if(
            ~F.col("is_left")
        )
        buckets = (
            entries.groupBy("bucket")
            .agg(pair_count.alias("pairs"), F.sum("growth").alias("refiled"))
            .filter(F.col("pairs") > 0)
            .select(
                "bucket", F.col("pairs") > F.col("refiled") * _MAX_COMPARISONS_PER_ENTRY
            )
            .toDF("bucket", "crowded")
        )
        bucketed, metrics = materialize_with_metrics(
            lookup_join(entries, buckets, ["bucket"], "inner"),
            crowded=F.count_if("crowded"),
        )
        final_dfs.append(bucketed.filter(~F.col("crowded")))
        if not metrics["crowded"]:
            break
        entries = bucketed.filter("crowded").drop("crowded")

    bucketed = reduce(DataFrame.unionByName, final_dfs)
    left = bucketed.filter("is_left").select("bucket", F.struct(*payload).alias("left"))
    right = bucketed.filter(~F.col("is_left")).select(
        "bucket", F.struct(*payload).alias("right")
    )
    return balanced_join(left, right, ["bucket"])


def _with_trigrams(names: DataFrame) -> DataFrame:
    """Add an `id` and the distinct `trigrams`, each packing three code points into one integer."""
    code_points = F.col("letters")

    def pack_trigram(offset: Column) -> Column:
        return sum(
            F.shiftleft(code_points[offset + i], i * _CODE_POINT_BITS) for i in range(3)
        )

    trigrams = F.transform(F.sequence(F.lit(0), F.size(code_points) - 3), pack_trigram)
    return (
        names.filter(F.length("name") >= 3)
        .withColumn(
            "letters",
            F.transform(F.split("name", ""), lambda c: F.ascii(c).cast("long")),
        )
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "trigrams": F.array_distinct(trigrams),
            }
        )
        .drop("letters")
    )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Sort each name's `trigrams` by ascending frequency and hash them into a 64-bit `mask`."""
    occurrences = names.select("id", "is_left", F.explode("trigrams").alias("trigram"))
    counts = occurrences.groupBy("trigram").count()
    top_trigrams = counts.orderBy(F.desc("count"), "trigram").limit(
        _MAX_RANKED_TRIGRAMS
    )
    ranked = F.sort_array(F.collect_list(F.struct("count", "trigram")))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("trigram"), F.lit(64))
    )
    return (
        occurrences.join(F.broadcast(top_trigrams), "trigram", "left")
        .groupBy("id", "is_left")
        .agg(ranked["trigram"].alias("trigrams"), F.bit_or(bit).alias("mask"))
    )
