"""Tests for single-source searches against brute-force results."""

from math import inf

import pytest
from pyspark.errors import PySparkException

from routegraph import as_routes, relax, seed_routes, shortest_paths
from routegraph.jobs.reweighting import write_reweighted_edges
from routegraph.operators import order_chains, variants
from routegraph.operators.negative_cycles import negative_cycle_reach
from routegraph.plans.scratch import checkpoint
from tests import brute_force
from tests.sample_graphs import (
    NODES,
    EDGE_CASE_GRAPH,
    SIGNED_GRAPH,
    START_NODE,
    random_graph,
    reweight_with_potentials,
)
from tests.support import create_edges_df, create_df, rows_by_key

NEGATIVE_CYCLE_GRAPH = [
    ("SWAP", START_NODE, 0),
    *random_graph(4, NODES, 55, weights=(-3, -1, 1, 2, 4, 6)),
]


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs_with_negative_weights(spark, seed):
    edges = reweight_with_potentials(random_graph(seed), seed)
    source = edges[0][0]
    routes_df = shortest_paths(
        create_edges_df(spark, edges).repartition(seed + 1), source
    )
    assert rows_by_key(routes_df) == brute_force.route_table(edges, source)


def test_repeated_relaxation_matches_hop_limited_search(spark):
    edges_df = create_edges_df(spark, SIGNED_GRAPH)
    routes_df = seed_routes(edges_df, "SWAP")
    for n_steps in range(5):
        assert rows_by_key(routes_df) == brute_force.route_table(
            SIGNED_GRAPH, "SWAP", n_steps
        )
        routes_df = checkpoint(relax(routes_df, edges_df))
    assert rows_by_key(routes_df) == rows_by_key(
        shortest_paths(edges_df, "SWAP", max_hops=5)
    )


def test_zero_hop_limit_reaches_only_source(odd_edges):
    assert rows_by_key(
        shortest_paths(odd_edges, START_NODE, max_hops=0)
    ) == brute_force.route_table(EDGE_CASE_GRAPH, START_NODE, 0)
    with pytest.raises(ValueError, match="max_hops"):
        shortest_paths(odd_edges, START_NODE, max_hops=-1)


def test_overflow_fails_even_without_ansi_mode(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    edges_df = create_edges_df(session, [("A", "B", 2**62), ("B", "C", 2**62)])
    with pytest.raises(PySparkException, match="(?i)overflow"):
        shortest_paths(edges_df, "A")
    schema = "node string, distance long, path array<string>"
    raw_routes_df = create_df(session, [("A", 0, None), ("A", 2**62, None)], schema)
    with pytest.raises(PySparkException, match="overflow"):
        relax(as_routes(raw_routes_df), edges_df).collect()


def test_round_trips_rejects_negative_weights(spark):
    with pytest.raises(PySparkException, match="negative_weight"):
        variants.round_trips(create_edges_df(spark, "A,B,1 B,A,-2"), "A")


def test_forwarding_table_is_loop_free(odd_edges):
    table = rows_by_key(variants.forwarding_table(odd_edges, "YARD"))
    weights = brute_force.min_edge_weights(EDGE_CASE_GRAPH)
    for node, distances in brute_force.all_distances(EDGE_CASE_GRAPH).items():
        path = [node]
        while table[path[-1]][1] is not None:
            path.append(table[path[-1]][1])
            assert len(set(path)) == len(path)
        assert table[node][0] == distances.get("YARD")
        if "YARD" in distances:
            assert (path[-1], brute_force.walk_cost(weights, path)) == (
                "YARD",
                distances["YARD"],
            )


@pytest.mark.parametrize(
    "edges", [SIGNED_GRAPH, NEGATIVE_CYCLE_GRAPH], ids=["islands", "random"]
)
def test_nodes_downstream_of_negative_cycles_are_unbounded(spark, edges):
    expected = dict.fromkeys(brute_force.nodes(edges), ("unreachable", None))
    for node, cost in brute_force.min_walk_costs(edges, ["SWAP"]).items():
        expected[node] = ("unbounded", None) if cost == -inf else ("finite", cost)
    assert {status for status, _ in expected.values()} == {
        "unreachable",
        "unbounded",
        "finite",
    }
    assert (
        rows_by_key(negative_cycle_reach(create_edges_df(spark, edges), "SWAP"))
        == expected
    )


def test_reweighting_produces_non_negative_weights(spark, tmp_path):
    potentials = brute_force.min_walk_costs(
        SIGNED_GRAPH, brute_force.nodes(SIGNED_GRAPH)
    )
    reweighted_edges = rows_by_key(
        write_reweighted_edges(
            create_edges_df(spark, SIGNED_GRAPH),
            f"{tmp_path}/edges",
            f"{tmp_path}/lost",
        ),
        2,
    )
    assert reweighted_edges == {
        (src, dst): (
            weight,
            potentials[src],
            potentials[dst],
            weight + potentials[src] - potentials[dst],
        )
        for (src, dst), weight in brute_force.min_edge_weights(SIGNED_GRAPH).items()
        if -inf not in (potentials[src], potentials[dst])
    }
    assert min(row[-1] for row in reweighted_edges.values()) == 0
    unbounded_nodes = {
        row.node for row in spark.read.parquet(f"{tmp_path}/lost").collect()
    }
    assert unbounded_nodes == {
        node for node, potential in potentials.items() if potential == -inf
    }


def test_part_chains_match_explicit_edge_list_for_large_order(spark):
    src_parts, dst_parts = range(1, 21), range(15, 40)
    line_items = [(1, part, 1, 1.0) for part in src_parts] + [
        (1, part, 2, part + 0.5) for part in dst_parts
    ]
    line_items += [
        (2, 7, 1, 1.0),
        (2, 50, 2, 3.0),
        (3, 16, 1, None),
        (3, 39, 2, 2.0),
        (3, 7, 1, 1.0),
    ]
    edges = [(f"P{src}", f"P{dst}", dst) for src in src_parts for dst in dst_parts]
    edges += [("P7", "P50", 3), ("P16", "P39", 2), ("P7", "P39", 2)]
    expected = brute_force.route_table(edges, "P7")
    del expected["P7"]
    schema = "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double"
    assert (
        rows_by_key(order_chains.part_chains(create_df(spark, line_items, schema)))
        == expected
    )
