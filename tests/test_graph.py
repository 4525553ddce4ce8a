"""Tests for connected components and nearest goals against a pure-Python breadth-first search."""

import random

import pytest

from shelfwatch.operators.graph import connected_components, find_nearest_goals
from tests.support import create_df, collect_tuples


def generate_random_edges(seed: int, nodes: int, edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


def compute_distances(edges: list[tuple[int, int]], start: int) -> dict[int, int]:
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize(
    "edges",
    [
        [(n, n + 1) for n in range(600)],
        [(7, n) for n in range(300)] + [(n, n + 300) for n in range(300)],
        generate_random_edges(seed=1, nodes=300, edges=170),
    ],
    ids=["chain", "star", "scattered"],
)
def test_component_id_is_minimum_node_id(spark, edges):
    undirected_edges = [(src, dst) for src, dst in edges if src != dst]
    undirected_edges += [(dst, src) for src, dst in undirected_edges]
    expected = {}
    for node in sorted({src for src, _ in undirected_edges}):
        if node not in expected:
            expected |= dict.fromkeys(compute_distances(undirected_edges, node), node)
    result_df = connected_components(
        create_df(spark, "source long, target long", edges)
    )
    assert collect_tuples(result_df) == sorted(expected.items())


@pytest.mark.parametrize(
    "edges, goals",
    [
        (
            [(n, n + 1) for n in range(150)] + [(200, 201), (201, 200), (202, 202)],
            [150],
        ),
        ([(n, n + step) for n in range(16) for step in (1, 2, -1)], [16, 17]),
        (generate_random_edges(seed=2, nodes=120, edges=170), list(range(0, 120, 15))),
        (generate_random_edges(seed=3, nodes=60, edges=200), [1, 2]),
    ],
    ids=["chain and dead ends", "ladder", "sparse", "dense"],
)
def test_selects_nearest_goal_and_breaks_ties_by_smallest_value(spark, edges, goals):
    expected = []
    for node in {src for src, _ in edges} - set(goals):
        reachable = [
            (hops, -dst)
            for dst, hops in compute_distances(edges, node).items()
            if dst in goals
        ]
        expected += [(node, *min(reachable))] if reachable else []
    result_df = find_nearest_goals(
        create_df(spark, "source long, target long", edges),
        create_df(spark, "node long, goal long", [(goal, -goal) for goal in goals]),
    )
    assert collect_tuples(result_df) == sorted(expected)
