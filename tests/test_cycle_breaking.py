"""Removing negative cycles: none may be left, and every removed link must be needed."""

import logging
import random

import pytest
from routegraph.operators import cycle_breaking
from routegraph.operators.cycle_breaking import cycle_closing_links
from tests import brute_force
from tests.sample_graphs import (
    NODES,
    EDGE_CASE_GRAPH,
    grid_graph,
    random_graph,
    reweight_with_potentials,
)
from tests.support import create_edges_df, rows_by_key


def assert_minimal_edge_removal(edges, removed):
    weights = brute_force.min_edge_weights(edges)
    remaining_weights = {
        edge: weight for edge, weight in weights.items() if edge not in removed
    }
    assert not brute_force.has_negative_cycle(remaining_weights)
    for edge, (weight, cycle, cycle_weight) in removed.items():
        assert weight == weights[edge]
        assert (
            tuple(cycle[:2]) == edge
            and cycle[-1] == cycle[0]
            and len(set(cycle)) == len(cycle) - 1
        )
        assert (
            brute_force.walk_cost(remaining_weights | {edge: weight}, cycle)
            == cycle_weight
            < 0
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_edge_removal_is_minimal_for_overlapping_cycles(spark, seed):
    edges = random_graph(
        seed, NODES[:10], n_edges=36, weights=(-7, -3, -1, 0, 1, 2, 4, 6)
    )
    removed = rows_by_key(cycle_closing_links(create_edges_df(spark, edges)), 2)
    assert len(removed) > 3
    assert_minimal_edge_removal(edges, removed)


def test_searches_over_per_node_limit_are_retried(spark, monkeypatch):
    monkeypatch.setattr(cycle_breaking, "SEARCHES_PER_NODE", 2)
    monkeypatch.setattr(cycle_breaking, "MAX_FIRST_STEPS", 0)
    edges = [
        *random_graph(3, NODES[:10], n_edges=30, weights=(-4, -2, 0, 1, 2, 4, 6)),
        ("loop", "loop", -1),
    ]
    assert_minimal_edge_removal(
        edges, rows_by_key(cycle_closing_links(create_edges_df(spark, edges)), 2)
    )


def test_search_size_is_bounded_with_many_large_negative_weights(spark, caplog):
    grid_edges = grid_graph("g", 10)
    rng = random.Random(0)
    nodes = sorted(brute_force.nodes(grid_edges))
    edges = [*grid_edges, *((*rng.sample(nodes, 2), -10_000) for _ in range(200))]
    edges += [(f"outside {node}", node, -10_000) for node in nodes]
    with caplog.at_level(logging.INFO, "routegraph.plans.loops"):
        removed = rows_by_key(cycle_closing_links(create_edges_df(spark, edges)), 2)
    assert_minimal_edge_removal(edges, removed)
    iteration_stats = [record.args for record in caplog.records]
    assert max(
        n_rows for _, _, n_rows in iteration_stats
    ) <= cycle_breaking.SEARCHES_PER_NODE * len(nodes)
    assert (
        sum(iteration == 1 for iteration, _, _ in iteration_stats) <= 5
    ), "one turn settles them all"


def test_removes_no_edges_without_negative_cycles(spark):
    assert cycle_closing_links(
        create_edges_df(spark, reweight_with_potentials(EDGE_CASE_GRAPH))
    ).isEmpty()
