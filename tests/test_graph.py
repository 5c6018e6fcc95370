"""Test graph operators against sequential reference traversals."""

from random import Random

import pytest

from duewatch.operators.graph import connected_components, resolve_roots, reachable
from tests.builders import collect_sorted_rows


def walk_to_root(parents: dict[int, int], node: int) -> tuple[int, int, int, bool]:
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    has_cycle = path[-1] in parents
    root = min(path[path.index(parents[path[-1]]) :]) if has_cycle else path[-1]
    return node, root, path.index(root), has_cycle


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_resolve_roots_handles_long_chains_and_cycles(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(3)
    nodes = iter(rng.sample(range(-2000, 2000), 2000))
    parents = {}
    for length in (2, 3, 4, 16, 37):
        cycle = [next(nodes) for _ in range(length)]
        parents |= zip(cycle, cycle[1:] + cycle[:1])
    for length, end in ((300, next(nodes)), (70, rng.choice(list(parents)))):
        chain = [next(nodes) for _ in range(length)]
        parents |= zip(chain, [*chain[1:], end])
    for _ in range(400):
        parents[next(nodes)] = rng.choice(list(parents))

    edges = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert collect_sorted_rows(resolve_roots(edges)) == sorted(
        walk_to_root(parents, node) for node in parents
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_reachable_returns_exactly_start_nodes_and_descendants(request, session):
    spark = request.getfixturevalue(session)
    chain = [(node, node + 1) for node in range(22)]
    cycles = [(30, 31), (31, 32), (32, 33), (33, 30), (40, 41), (41, 42), (42, 40)]
    edges = spark.createDataFrame([*chain, *cycles, (50, 51), (51, 51), (None, 60)])
    start_nodes = spark.createDataFrame([(4,), (4,), (31,), (50,), (70,), (None,)])
    actual = [node for (node,) in collect_sorted_rows(reachable(start_nodes, edges))]
    assert actual == [None, *range(4, 23), 30, 31, 32, 33, 50, 51, 70]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)] * 2
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(190)]
    expected: list[set[int]] = []
    for edge in edges:
        overlapping = [members for members in expected if members & set(edge)]
        expected = [c for c in expected if c not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    actual: dict[int, set[int]] = {}
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        actual.setdefault(component, set()).add(node)
    assert sorted(actual.values(), key=min) == sorted(expected, key=min)
