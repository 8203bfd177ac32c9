"""Tests for graph algorithms against plain Python and NumPy reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bugmart.operators import graph
from tests.comparing import collect_sorted


@pytest.mark.parametrize("per_task", [40, graph.LINKS_PER_TASK])
def test_connected_components_on_long_chain_hub_and_random_edges(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", per_task)
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(-5, 2_000)]
    hub_edges = [(9_000, n) for n in range(5_000, 6_000)] * 2
    random_edges = [tuple(rng.choices(range(10_000, 10_400), k=2)) for _ in range(180)]
    edges = [*chain_edges, *hub_edges, *random_edges, (2**62, 2**62)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    components_df = graph.connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    expected = sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )
    assert collect_sorted(components_df) == expected


def test_page_rank_equals_power_iteration_when_hubs_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 4)
    rng = random.Random(4)
    num_nodes = 40
    iterations = 7
    edges = [(0, node) for node in range(1, num_nodes)]
    edges += [(rng.randrange(25), rng.randrange(1, num_nodes)) for _ in range(150)]

    weights = np.zeros((num_nodes, num_nodes))
    np.add.at(weights, tuple(zip(*edges)), 1)
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.2 / num_nodes + 0.8 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranked_df = graph.page_rank(
        spark.createDataFrame(edges, "src bigint, dst bigint"), iterations, 0.8
    )
    actual = [score for _, score in collect_sorted(ranked_df, "node", "score")]
    assert actual == pytest.approx(scores, rel=1e-12)
