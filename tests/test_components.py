"""Test connected components against a breadth-first search reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.schemas import ID, columns
from tests.support.tables import create_df, to_tuples

RNG = random.Random(3)
GRAPHS = {
    "no edges": [],
    "loops and copies": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "rising chain": list(pairwise(range(200))),
    "shuffled chain": list(pairwise(RNG.sample(range(-100, 100), 200))),
    "hub with the largest id": [(500, leaf) for leaf in range(300)],
    "sparse": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(250)],
}


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    rows_by_node = {}
    for start in sorted(neighbours):
        visited, frontier = set(), {start} - rows_by_node.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        rows_by_node |= {node: (node, start, len(visited)) for node in visited}
    return sorted(rows_by_node.values())


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference(spark, shape):
    edges_df = create_df(spark, columns(node=ID, neighbour=ID), GRAPHS[shape])
    assert sorted(
        to_tuples(connected_components(edges_df))
    ) == reference_connected_components(GRAPHS[shape])
