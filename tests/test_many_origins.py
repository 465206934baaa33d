"""Tests for route counts and multi-source searches against closed-form and brute-force results."""

import logging
import random
from collections import Counter
from itertools import pairwise

import pytest
from routegraph.operators.analysis import betweenness, route_counts
from tests import brute_force
from tests.odd_tables import DEPOT_SCHEMA, DEPOTS, REQUEST_SCHEMA
from tests.sample_graphs import (
    NODES,
    EDGE_CASE_GRAPH,
    START_NODE,
    grid_graph,
    random_graph,
)
from tests.support import create_edges_df, create_df, rows_by_key, create_nodes_df

DISTANCES = brute_force.all_distances(EDGE_CASE_GRAPH)
MOSTLY_ZERO_WEIGHT_GRAPH = random_graph(11, [*NODES, "z1"], 70, weights=(0, 0, 1))


@pytest.fixture(scope="module")
def depot_table(spark):
    return create_df(spark, DEPOTS, DEPOT_SCHEMA)


def test_route_counts_on_grid_match_binomial_coefficients(spark):
    counts = rows_by_key(
        route_counts(create_edges_df(spark, grid_graph("g", 6) * 2), "g0.0")
    )
    assert (counts["g0.0"], counts["g0.5"], counts["g5.5"]) == (
        (0, 1, 0),
        (5, 1, 1),
        (10, 252, 2),
    )


def test_betweenness_weights_tied_shortest_paths_equally(spark):
    edges = (
        [edge for edge in EDGE_CASE_GRAPH if edge[2] > 0]
        + grid_graph("g", 3)
        + [("a", "g0.0", 1), ("g0.0", "g1.1", 2)]
    )
    sources = [START_NODE, "HUB00", "g2.2", "YARD"]
    expected = Counter(dict.fromkeys(brute_force.nodes(edges), 0.0))
    for source in sources:
        for paths in brute_force.all_shortest_paths(edges, source).values():
            for path in paths:
                expected.update(dict.fromkeys(path[1:-1], 1 / len(paths)))
    scores_df = betweenness(
        create_edges_df(spark, edges),
        create_nodes_df(spark, [*sources, START_NODE, None]),
    )
    assert rows_by_key(scores_df) == pytest.approx(dict(expected))


def _edge_overlap_ratio(path_a, path_b):
    return len(set(pairwise(path_a)) & set(pairwise(path_b))) / (
        min(len(path_a), len(path_b)) - 1
    )


# Six origins reach a large fan-out, but requests only traverse a grid with tied paths and a zero-weight cycle.
FAN_GRAPH = [
    *grid_graph("g", 3),
    *[
        ("g1.1", "twin", 0),
        ("twin", "g1.1", 0),
        ("twin", "g2.1", 1),
        ("g0.0", "g0.2", 2),
    ],
    *((f"o{n}", f"g0.{n % 2}", n) for n in range(6)),
    *(("g0.1", f"leaf{n}", 1) for n in range(200)),
]
FAN_GRAPH_TRIPS = [
    (f"o{n}", dst) for n in range(6) for dst in ("g2.2", "g2.1", f"o{n}")
]


def _run_on_fan_graph(spark, caplog, operator, n_keys):
    """Return the operator's result and the brute-force walks, asserting that no search used more rows than nodes."""
    requests_df = create_df(
        spark,
        [(i, None, *trip) for i, trip in enumerate(FAN_GRAPH_TRIPS)],
        REQUEST_SCHEMA,
    )
    with caplog.at_level(logging.INFO, "routegraph.plans.loops"):
        result = rows_by_key(
            operator(create_edges_df(spark, FAN_GRAPH), requests_df), n_keys
        )
    assert max(record.args[2] for record in caplog.records) <= len(
        brute_force.nodes(FAN_GRAPH)
    )
    return result, [
        brute_force.shortest_walks(FAN_GRAPH, src, 8)[dst]
        for src, dst in FAN_GRAPH_TRIPS
    ]
