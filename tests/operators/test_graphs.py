"""Test graph operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.measuring import final_plan
from tests.rows import frame, collect_sorted
from wayfold.operators.graphs import (
    cheapest_paths,
    connected_components,
    earliest_arrivals,
    page_rank,
)
from wayfold.sources.scratch import IterationCheckpoint


def test_connected_components_of_chain_star_pair_and_self_loop(spark):
    nodes = random.Random(3).sample(range(1000), 400)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], spoke) for spoke in nodes[201:390]),
    ]
    edges += [
        (nodes[390], nodes[391]),
        (nodes[391], nodes[390]),
        (nodes[392], nodes[392]),
    ]
    component_by_node = brute_force.components(edges)
    sizes = Counter(component_by_node.values())
    result_df = connected_components(frame(spark, edges, "src bigint, dst bigint"))
    assert collect_sorted(result_df) == sorted(
        (node, label, sizes[label]) for node, label in component_by_node.items()
    )


def test_cheapest_paths_break_ties_by_fewest_hops(spark):
    rng = random.Random(4)
    edges = [
        (rng.randrange(30), rng.randrange(32), rng.randrange(1, 4)) for _ in range(150)
    ]
    edges += [(0, 40, 1), (40, 41, 1), (0, 41, 2), (50, 0, 1)]
    graph = frame(spark, edges, "src bigint, dst bigint, weight bigint")
    actual = collect_sorted(cheapest_paths(graph, frame(spark, [(0,)], "node bigint")))
    assert actual == sorted(
        (node, *label) for node, label in brute_force.shortest_paths(edges, 0).items()
    )
    assert (41, 2, 1) in actual


def test_cheapest_paths_iterate_until_convergence(spark):
    chain = frame(
        spark, [(n, n + 1, 2) for n in range(13)], "src int, dst int, weight bigint"
    )
    result_df = cheapest_paths(chain, frame(spark, [(0,)], "node int"))
    assert collect_sorted(result_df) == [(n, 2 * n, n) for n in range(14)]


def test_earliest_arrivals_respect_time_order_and_allow_same_second_hops(spark):
    edges = [
        ("s", "z", 5),
        ("z", "a", 5),
        ("a", "y", 5),
        ("a", "too early", 4),
        ("s", "y", 9),
        ("y", "s", 6),
    ]
    graph = frame(spark, edges, "src string, dst string, second bigint")
    result_df = earliest_arrivals(graph, frame(spark, [("s",)], "node string"))
    assert collect_sorted(result_df) == [("a", 5), ("s", None), ("y", 5), ("z", 5)]


def test_page_rank_handles_hub_cycle_and_dangling_nodes(spark):
    edges = [(0, spoke, 1 + spoke % 3) for spoke in range(1, 300)]
    edges += [(1, 0, 1), (1, 2, 9), (2, 3, 1), (3, 2, 1)]
    result_df = page_rank(frame(spark, edges, "src bigint, dst bigint, weight bigint"))
    assert dict(result_df.collect()) == pytest.approx(
        brute_force.page_rank(edges), rel=1e-9
    )


def test_page_rank_rejects_damping_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(frame(spark, [], "src bigint, dst bigint, weight bigint"), damping=1)


def test_page_rank_iterations_do_not_broadcast_graph(spark, monkeypatch):
    plans = []
    original_store = IterationCheckpoint.store

    def spy_store(checkpoint, df):
        df.collect()
        plans.append(final_plan(df))
        return original_store(checkpoint, df)

    monkeypatch.setattr(IterationCheckpoint, "store", spy_store)
    edges = [(0, 1, 1), (0, 2, 3), (1, 2, 1)]
    result_df = page_rank(frame(spark, edges, "src bigint, dst bigint, weight bigint"))
    assert dict(result_df.collect()) == pytest.approx(
        brute_force.page_rank(edges), rel=1e-9
    )
    assert "Join" in plans[-1]
    assert not any("Broadcast" in plan for plan in plans)
