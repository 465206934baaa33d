"""Tests for persisted tables: resumable searches, upserts, refreshes and partial overwrites."""

import logging
import random

import pytest

from routegraph import ForeignStateError
from routegraph.jobs.resumable_search import resumable_shortest_paths
from routegraph.jobs.stores import EdgeStore, RouteStore
from routegraph.operators.changes import CHANGE_SCHEMA, apply_changes, invalid_changes
from routegraph.sources.batch_table import BatchTable
from routegraph.sources.distance_table import DistanceTable
from tests import brute_force, odd_tables
from tests.sample_graphs import (
    EIGHT_NODE_GRAPH,
    EDGE_CASE_GRAPH,
    START_NODE,
    random_graph,
)
from tests.support import (
    create_edges_df,
    create_df,
    to_sorted_tuples,
    rows_by_key,
    create_nodes_df,
)

SCHEMA = "key string, value int"


def _simulate_partial_write(output_dir):
    """Simulate a crash mid-write by creating a directory with a dummy part file."""
    output_dir.mkdir()
    (output_dir / "part-00000.parquet").write_text("cut off")


def test_batches_are_upserted_exactly_once(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    assert rows_by_key(table.read()) == {}
    table.write(0, create_df(spark, [("a", 5), ("b", 5)], SCHEMA))
    _simulate_partial_write(tmp_path / "batch_1_crashed")
    assert not table.has(1)
    table.write(1, create_df(spark, [("b", 1), ("c", None)], SCHEMA))
    table.write(1, create_df(spark, [("a", 9)], SCHEMA))
    assert rows_by_key(table.read()) == {"a": 5, "b": 1, "c": None}

    table.compact()
    assert all("snapshot_1" in path for path in table.read().inputFiles())
    table.write(2, create_df(spark, [("a", 0)], SCHEMA))
    assert rows_by_key(table.read()) == {"a": 0, "b": 1, "c": None}
    assert rows_by_key(table.batch(1)) == {"b": 1, "c": None}


def test_recompute_overwrites_only_requested_sources(spark, tmp_path):
    table = DistanceTable(spark, str(tmp_path))
    table.recompute(
        create_edges_df(spark, "a,x,1 A,x,2 ,x,3"),
        create_nodes_df(spark, ["a", "A", ""]),
    )
    table.recompute(
        create_edges_df(spark, "a,y,7 A,y,8"), create_nodes_df(spark, ["a", ""])
    )
    expected = {("a", "a"): 0, ("a", "y"): 7, ("A", "A"): 0, ("A", "x"): 2}
    assert rows_by_key(table.read(), 2) == expected
    table.compact()
    assert rows_by_key(table.read(), 2) == expected
    assert to_sorted_tuples(table.searched_starts()) == [("",), ("A",), ("a",)]


def test_search_resumes_without_recomputing_saved_steps(spark, tmp_path, caplog):
    edges_df = create_edges_df(spark, EIGHT_NODE_GRAPH)
    state_dir = str(tmp_path)
    partial_df = resumable_shortest_paths(
        edges_df, "N7", state_dir, stop_after=3, save_every=2
    )
    assert rows_by_key(partial_df) == brute_force.route_table(EIGHT_NODE_GRAPH, "N7", 3)
    _simulate_partial_write(next(tmp_path.iterdir()) / "snapshot_4_crashed")

    with pytest.raises(ForeignStateError):
        resumable_shortest_paths(edges_df, "N0", state_dir)
    with pytest.raises(ForeignStateError):
        resumable_shortest_paths(edges_df.replace(7, 6, "weight"), "N7", state_dir)
    with pytest.raises(ValueError, match="already 3 edges deep"):
        resumable_shortest_paths(edges_df, "N7", state_dir, stop_after=2)

    with caplog.at_level(logging.INFO, "routegraph.plans.loops"):
        for equivalent_df in (edges_df.union(edges_df), edges_df):
            final_df = resumable_shortest_paths(equivalent_df, "N7", state_dir)
            assert rows_by_key(final_df) == brute_force.route_table(
                EIGHT_NODE_GRAPH, "N7"
            )
    assert (
        len(caplog.records) == 3
    ), "routes of five edges take six steps, of which three were saved"


def test_merge_is_order_independent_and_idempotent(spark, odd_edges, tmp_path):
    rows = odd_tables.generate_changes(random.Random(5))
    changes_df = create_df(spark, rows, CHANGE_SCHEMA)
    EdgeStore.create(odd_edges, str(tmp_path))
    store = EdgeStore(spark, str(tmp_path))
    newest_first = sorted(rows, key=lambda row: row[2], reverse=True)
    for batch in (newest_first[:50], newest_first[50:], newest_first[70:]):
        store.compact()
        store.merge(create_df(spark, batch, CHANGE_SCHEMA))
    assert to_sorted_tuples(store.edges().drop("change_id")) == to_sorted_tuples(
        apply_changes(odd_edges, changes_df)
    )
    assert to_sorted_tuples(store.quarantine()) == to_sorted_tuples(
        invalid_changes(changes_df).distinct()
    )
    assert store.quarantine().select("reason").distinct().count() == 6
    with pytest.raises(FileExistsError):
        EdgeStore.create(odd_edges, str(tmp_path))


def test_refreshed_routes_match_full_recompute(spark, odd_edges, tmp_path):
    store = RouteStore.create(odd_edges, START_NODE, str(tmp_path))
    rng = random.Random(8)
    remaining_edges = [edge for edge in EDGE_CASE_GRAPH if "z1" not in edge]
    edges = [
        (src, dst, max(0, weight + rng.choice([-1, 0, 0, 2])))
        for src, dst, weight in remaining_edges
    ]
    edges += [("a", "brand-new", 1), *random_graph(9, n_edges=5)]
    old = brute_force.route_table(EDGE_CASE_GRAPH, START_NODE)
    new = brute_force.route_table(edges, START_NODE)
    distances = {
        node: (old.get(node, [None])[0], new.get(node, [None])[0]) for node in old | new
    }

    changed_df = store.refresh(create_edges_df(spark, edges))
    assert rows_by_key(changed_df) == {
        node: pair for node, pair in distances.items() if pair[0] != pair[1]
    }
    assert rows_by_key(store.routes()) == new

    paths_before = set(tmp_path.iterdir())
    assert store.refresh(create_edges_df(spark, edges)).isEmpty()
    assert set(tmp_path.iterdir()) == paths_before
