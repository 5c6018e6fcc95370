"""Test similarity joins against brute force, using synthetic names with many bucket collisions."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from duewatch.operators.similarity import (
    edit_distance_self_join,
    trigram_similarity_join,
)
from tests.builders import collect_sorted_rows


def generate_similar_names(seed: int) -> list[str]:
    rng = Random(seed)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abcé\U0001f3ed", k=rng.randint(1, max_length)))

    long_name = "".join(Random(0).choices("abcdefghijklmnop", k=600))
    return [
        *(generate_word(7) + "logistikgmbh" for _ in range(500)),
        *(f"filiale{number}" for number in rng.sample(range(3000), 300)),
        *(generate_word(4) for _ in range(150)),
        *(
            long_name[:index] + generate_word(2) + long_name[index + 1 :]
            for index in (0, 300, 599)
        ),
    ]


def create_names_df(spark, names: list[str]):
    return spark.createDataFrame([(name,) for name in names], "name string")


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_self_join_matches_brute_force(spark, max_edits):
    names_df = create_names_df(spark, generate_similar_names(1))
    left_df = names_df.distinct().toDF("a")
    right_df = names_df.distinct().toDF("b")
    all_pairs_df = left_df.join(right_df, F.col("a") < F.col("b")).withColumn(
        "distance", F.levenshtein("a", "b")
    )
    matches = [
        (*sorted(row[:2]), row[2])
        for row in edit_distance_self_join(names_df, max_edits).collect()
    ]
    assert sorted(matches) == collect_sorted_rows(
        all_pairs_df.filter(F.col("distance") <= max_edits)
    )


@pytest.mark.parametrize("threshold", [0.7, 1.0])
def test_trigram_similarity_join_matches_brute_force(spark, threshold):
    left_names = generate_similar_names(2)
    right_names = generate_similar_names(3)
    trigrams = {
        name: set(zip(name, name[1:], name[2:])) for name in left_names + right_names
    }
    expected = []
    for a, b in product(set(left_names), set(right_names)):
        intersection_size = len(trigrams[a] & trigrams[b])
        if (
            intersection_size
            and (similarity := intersection_size / len(trigrams[a] | trigrams[b]))
            >= threshold
        ):
            expected.append((a, b, similarity))
    matches_df = trigram_similarity_join(
        create_names_df(spark, left_names),
        create_names_df(spark, right_names),
        threshold,
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)
