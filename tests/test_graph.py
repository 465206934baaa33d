"""Tests for adjacency lists, connected components, graph size estimates and degree statistics."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from routegraph import adjacency
from routegraph.operators import graph
from routegraph.operators.components import weak_components, strong_components
from routegraph.operators.graph import approx_graph_size
from routegraph.plans import layout
from routegraph.queries.tables import network
from tests import brute_force
from tests.sample_graphs import EDGE_CASE_GRAPH, random_graph
from tests.support import create_edges_df, to_sorted_tuples, rows_by_key

SPARSE_GRAPH = random_graph(5, [f"s{i}" for i in range(60)], n_edges=85)


@pytest.mark.parametrize("adaptive", [True, False])
def test_adjacency_paginates_sorted_edges_per_node(spark, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    edges = [*EDGE_CASE_GRAPH, *[("HUB00", "a", 2)] * 10]
    expected = {}
    for node in {src for src, _, _ in edges}:
        entries = sorted((dst, weight) for src, dst, weight in edges if src == node)
        expected |= {
            (node, i // 3 + 1): entries[i : i + 3] for i in range(0, len(entries), 3)
        }
    assert (
        rows_by_key(adjacency(create_edges_df(session, edges), page_size=3), 2)
        == expected
    )


def test_weak_components_handle_long_chains(spark):
    chain_edges = pairwise(f"c{i:03}" for i in range(300))
    edges = EDGE_CASE_GRAPH + [
        (a, b, 1) if index % 3 else (b, a, 1)
        for index, (a, b) in enumerate(chain_edges)
    ]
    undirected_hops = brute_force.all_hop_counts(
        edges + [(dst, src, weight) for src, dst, weight in edges]
    )
    expected = {
        node: (min(members), len(members)) for node, members in undirected_hops.items()
    }
    assert rows_by_key(weak_components(create_edges_df(spark, edges))) == expected


@pytest.mark.parametrize(
    "edges", [EDGE_CASE_GRAPH, SPARSE_GRAPH], ids=["odd", "sparse"]
)
def test_strong_components(spark, edges):
    hop_counts = brute_force.all_hop_counts(edges)
    expected = {}
    for node, reachable in hop_counts.items():
        members = {other for other in reachable if node in hop_counts[other]}
        expected[node] = (min(members), len(members), len(reachable) > len(members))
    assert rows_by_key(strong_components(create_edges_df(spark, edges))) == expected


def test_size_estimates_are_exact_for_small_graph(odd_edges):
    expected = (
        len(EDGE_CASE_GRAPH),
        len(brute_force.nodes(EDGE_CASE_GRAPH)),
        len(brute_force.min_edge_weights(EDGE_CASE_GRAPH)),
    )
    assert tuple(approx_graph_size(odd_edges).first()) == expected
    assert tuple(approx_graph_size(odd_edges.filter("weight < 0")).first()) == (0, 0, 0)


def test_size_estimates_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    edges_df = spark.range(200_000).selectExpr(
        "string(id % 50000) src", "string(id div 2) dst", "1L weight"
    )
    baseline = approx_graph_size(edges_df).first()
    assert baseline[1:] == pytest.approx((100_000, 200_000), rel=0.05)
    assert (
        approx_graph_size(
            edges_df.union(edges_df).repartition(3, F.hash("dst"))
        ).first()[1:]
        == baseline[1:]
    )


@pytest.fixture(scope="module")
def network_hops(spark, small_tables):
    edges_df = network(spark, small_tables)
    return edges_df, brute_force.all_hop_counts(to_sorted_tuples(edges_df))


def _fraction_within_tolerance(estimates, exact, abs_tol):
    assert estimates.keys() == exact.keys()
    within_tolerance = [
        abs(estimates[node] - value) <= max(0.2 * value, abs_tol)
        for node, value in exact.items()
    ]
    return sum(within_tolerance) / len(within_tolerance)


@pytest.fixture
def star(spark, monkeypatch):
    """Yield a 4,000-edge star graph in one partition, then assert that each task grouped only a small fraction."""
    original_pair_ends = graph._pair_ends
    partition_sizes = []

    def spy_pair_ends(edges_df):
        partition_sizes.extend(
            size for _, size in edges_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_pair_ends(edges_df)

    monkeypatch.setattr(graph, "_pair_ends", spy_pair_ends)
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 1)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 1200)
    yield spark.range(4000, numPartitions=1).selectExpr(
        "'0' src", "string(id div 2) dst", "id weight"
    )
    assert max(partition_sizes) < 200


def test_graph_summary_limits_edges_per_task(star):
    assert to_sorted_tuples(graph.graph_summary(star)) == [
        (2000, 4000, 2000, 2, 1999, 0, 3999)
    ]


def test_vertex_degrees_limits_edges_per_task(star):
    leaf_degrees = {str(i): (0, 2, 0, 1) for i in range(1, 2000)}
    assert (
        rows_by_key(graph.vertex_degrees(star))
        == {"0": (4000, 2, 2000, 1)} | leaf_degrees
    )
