"""Tests for dominators (single points of failure), checked against brute-force removal of each node."""

import pytest

from routegraph.operators import dominators, search
from routegraph.plans.layout import EdgeLayout
from tests import brute_force
from tests.sample_graphs import NODES, EDGE_CASE_GRAPH, START_NODE, random_graph
from tests.support import create_edges_df, rows_by_key

SPARSE_GRAPH = [
    *random_graph(5, NODES[1:], n_edges=48),
    (START_NODE, "HUB00", 1),
    ("HUB00", "a", 1),
    ("a", "n3", 1),
]


@pytest.mark.parametrize(
    ("edges", "word_bits"),
    [(EDGE_CASE_GRAPH, 62), (SPARSE_GRAPH, 3)],
    ids=["odd", "several words"],
)
def test_dominators_match_brute_force_node_removal(
    spark, monkeypatch, edges, word_bits
):
    monkeypatch.setattr(dominators, "WORD_BITS", word_bits)
    hops = brute_force.all_hop_counts(edges)[START_NODE]
    expected = {node: [] for node in hops}
    for removed_node in sorted(hops, key=hops.get):
        distances = brute_force.all_distances(
            [edge for edge in edges if removed_node not in edge[:2]], [START_NODE]
        )
        for node in (
            hops.keys()
            - distances.get(START_NODE, {START_NODE})
            - {removed_node, START_NODE}
        ):
            expected[node].append(removed_node)
    assert max(map(len, expected.values())) >= 4
    assert (
        rows_by_key(
            dominators.find_dominators(create_edges_df(spark, edges), START_NODE)
        )
        == expected
    )


def test_large_graph_updates_bitsets_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "MIN_TREE_EDGES", 1)
    monkeypatch.setattr(
        EdgeLayout,
        "leaving",
        lambda *args: pytest.fail("bits were joined with the edges"),
    )
    edges_df = create_edges_df(spark, "s,a,1 s,b,1 a,c,1 b,c,1 c,d,1")
    expected = {"a": ("s", 0), "b": ("s", 0), "c": ("s", 1), "d": ("c", 0)}
    assert rows_by_key(dominators.single_points_of_failure(edges_df, "s")) == expected
    assert rows_by_key(dominators.find_dominators(edges_df, "d")) == {"d": []}
