"""Tests for physical execution: shuffles per step, partitioning, data skew, checkpoints and configuration."""

import logging
import time
from math import inf
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timezone,
    lit,
    sort_array,
    spark_partition_id,
)

from routegraph import shortest_paths, vertices, write_report
from routegraph.operators.negative_cycles import negative_cycle_reach
from routegraph.operators.repairs import IncrementalGraph, repair_routes
from routegraph.operators.search import build_edge_layout, reached_routes
from routegraph.plans import layout as layouts
from routegraph.plans import loops, ordering
from routegraph.plans.joins import skew_join
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import Relaxation
from routegraph.plans.ordering import (
    number_rows_per_group,
    running_total,
    top_k_per_group,
)
from routegraph.plans.scratch import (
    OUTPUT_SETTING,
    checkpoint,
    checkpoint_root,
    discard,
    spill,
)
from routegraph.queries.reports import report_export
from routegraph.queries.tables import network
from tests import brute_force
from tests.sample_graphs import EDGE_CASE_GRAPH, SIGNED_GRAPH, START_NODE
from tests.support import (
    create_edges_df,
    create_df,
    rows_by_key,
    create_nodes_df,
    physical_plan,
    read_output_lines,
)


def _largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uncoalesced(spark):
    """Return a session that keeps all eight shuffle partitions and disables auto-broadcast to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(vertices(network(session, small_tables)))
    assert "GreaterThanOrEqual(weight,0)" in plan and "IsNotNull(src)" in plan


@pytest.fixture
def early_rest(monkeypatch):
    """Lower the thresholds so that small search states split off inactive rows, as large ones do."""
    monkeypatch.setattr(loops, "MIN_RESTING_ROWS", 1)
    monkeypatch.setattr(loops, "MAX_CHANGING_SHARE", 0.6)


@pytest.mark.usefixtures("early_rest")
def test_only_candidates_are_shuffled_after_first_step(spark, monkeypatch):
    original_step, plans = Relaxation.step, []

    def spy_step(*args):
        state_df = original_step(*args)
        plans.append(physical_plan(state_df))
        return state_df

    monkeypatch.setattr(Relaxation, "step", spy_step)
    shortest_paths(
        create_edges_df(spark, [(str(n), str(n + 1), 1) for n in range(10)]), "0"
    )
    assert (
        max(plan.count("SortMergeJoin") for plan in plans) == 3
    ), "the edges and two resting layers"
    for plan in plans[1:]:
        assert plan.count("InMemoryTableScan") == plan.count("SortMergeJoin")
        assert plan.count("ENSURE_REQUIREMENTS") == 1
        assert "partial_min" in plan.split("ENSURE_REQUIREMENTS")[1]
        assert not any(
            keyword in plan for keyword in ("Broadcast", "Python", "Cartesian")
        )


@pytest.mark.usefixtures("early_rest")
def test_resumed_search_can_split_off_inactive_rows_before_first_step(spark):
    added_edges = [("a", "i1", 1), (START_NODE, "z2", 0)]
    old, new = (
        brute_force.all_distances(edges, [START_NODE])[START_NODE]
        for edges in (EDGE_CASE_GRAPH, EDGE_CASE_GRAPH + added_edges)
    )
    distances_df = create_df(spark, old.items(), "node string, distance bigint")
    graph = IncrementalGraph.of(
        create_edges_df(spark, EDGE_CASE_GRAPH), distances_df
    ).grown(create_edges_df(spark, added_edges), distances_df)
    assert rows_by_key(graph.lowered()) == {
        node: cost for node, cost in new.items() if cost != old.get(node)
    }
    distances_df = create_df(spark, new.items(), "node string, distance bigint")
    assert rows_by_key(
        graph.grown(create_edges_df(spark, "HUB01,i3,-1"), distances_df).lowered()
    ) == {"i3": -1}


@pytest.fixture
def frontiers(monkeypatch):
    """Return a function that patches ``EdgeLayout.leaving`` to record ``callback(n_rows, joined_df)`` per frontier."""
    original_leaving = EdgeLayout.leaving
    observations = []

    def install_spy(callback):
        def spy_leaving(layout, frontier, n_rows=0, may_crowd=False):
            joined_df = original_leaving(layout, frontier, n_rows, may_crowd)
            observations.append(callback(n_rows, joined_df))
            return joined_df

        monkeypatch.setattr(EdgeLayout, "leaving", spy_leaving)
        return observations

    return install_spy


def test_repair_starts_only_from_nodes_near_changed_edges(spark, frontiers):
    edges = [(str(n // 3), str(n), 5) for n in range(1, 1000)]
    routes_df = shortest_paths(create_edges_df(spark, edges), "0")
    updated_edges = [edge for edge in edges if edge[1] != "30"] + [
        ("7", "90", 1),
        ("2", "500", 2),
    ]
    frontier_sizes = frontiers(lambda n_rows, joined_df: n_rows)
    assert rows_by_key(
        repair_routes(routes_df, create_edges_df(spark, updated_edges), "0")
    ) == brute_force.route_table(updated_edges, "0", 9)
    assert frontier_sizes[0] == 2 and sum(frontier_sizes) < 20


def _cached_rows_read(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "InMemory" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_frontier_prunes_cached_edge_scan(spark):
    edges_df = spark.range(layouts.MIN_PRUNED_EDGES).selectExpr(
        "string(id div 4) src", "string(id) dst"
    )
    frontier_df = create_nodes_df(spark, ["17", "123456", "nowhere"])
    with EdgeLayout(edges_df) as layout:
        pruned_df = layout.leaving(frontier_df, n_rows=3)
        unpruned_df = layout.leaving(frontier_df)
        assert (
            sorted(pruned_df.collect()) == sorted(unpruned_df.collect())
            and pruned_df.count() == 8
        )
        assert (
            0
            < _cached_rows_read(layout.leaving(frontier_df, n_rows=3))
            < layout.n_edges / 20
        )


def test_search_converges_in_max_hop_count_plus_one_steps(odd_edges, caplog):
    with caplog.at_level(logging.INFO, loops.logger.name):
        routes_df = shortest_paths(odd_edges, START_NODE)
    assert len(caplog.records) == routes_df.agg(F.max("hops")).first()[0] + 1


def test_hub_edges_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(layouts, "partition_count", lambda spark, n_rows: 8)
    edges_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'hub', string(id)) src", "string(id) dst"
    )
    with EdgeLayout(edges_df) as layout:
        out_edges_df = layout.leaving(vertices(edges_df))
        assert out_edges_df.count() == 200_000
        assert _largest_partition_share(out_edges_df) < 0.3


@pytest.mark.usefixtures("early_rest")
def test_salting_and_state_splitting_preserve_results(spark, monkeypatch):
    edges_df = create_edges_df(spark, SIGNED_GRAPH)
    monkeypatch.setattr(layouts, "MIN_HUB_EDGES", 1)
    monkeypatch.setattr(layouts, "partition_count", lambda spark, n_rows: 4)
    assert rows_by_key(shortest_paths(edges_df, START_NODE)) == brute_force.route_table(
        SIGNED_GRAPH, START_NODE
    )
    assert rows_by_key(
        shortest_paths(edges_df, "SWAP", max_hops=7)
    ) == brute_force.route_table(SIGNED_GRAPH, "SWAP", 7)
    reachable_df = negative_cycle_reach(edges_df, "SWAP").filter(
        "status != 'unreachable'"
    )
    costs = {
        node: cost if status == "finite" else -inf
        for node, (status, cost) in rows_by_key(reachable_df).items()
    }
    assert costs == brute_force.min_walk_costs(SIGNED_GRAPH, ["SWAP"])


def test_search_recovers_from_cache_eviction(spark, odd_edges, monkeypatch):
    original_step = Relaxation.step

    def evict_cache_and_step(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_step(*args)

    monkeypatch.setattr(Relaxation, "step", evict_cache_and_step)
    assert rows_by_key(
        shortest_paths(odd_edges, START_NODE)
    ) == brute_force.route_table(EDGE_CASE_GRAPH, START_NODE)


def test_search_retains_only_edge_and_result_checkpoints(spark, odd_edges):
    checkpoint_dir = Path(urlparse(checkpoint_root(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    conf_before = spark.conf.getAll
    with build_edge_layout(odd_edges) as layout:
        reached_routes(layout, START_NODE)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_skew_join_splits_hot_key_between_aggregations(uncoalesced):
    uncoalesced.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    uncoalesced.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = uncoalesced.range(60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    totals_df = (
        skew_join(skewed_df, counts_df, "key")
        .groupBy("key")
        .agg(F.sum(col("id") / col("count")))
    )
    assert len(totals_df.collect()) == 3000
    assert "skew=true" in physical_plan(totals_df)


def test_duplicate_rows_are_numbered_across_partitions(uncoalesced):
    df = uncoalesced.range(4000).selectExpr(
        "if(id < 3000, 'hot', string(id % 10)) name", "id div 3000 value"
    )
    numbered_df = number_rows_per_group(df, "name", "value")
    positions = rows_by_key(
        numbered_df.groupBy("name").agg(sort_array(collect_list("position")))
    )
    assert positions == {"hot": list(range(1, 3001))} | {
        str(n): list(range(1, 101)) for n in range(10)
    }

    totals_df = running_total(df.withColumn("value", lit(2)), "value", "name")
    assert sorted(row.running_total for row in totals_df.collect()) == list(
        range(2, 8001, 2)
    )
    assert _largest_partition_share(totals_df) < 0.3


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 name", "id")
    assert (
        "Partial"
        in physical_plan(top_k_per_group(df, 3, ["name"], ["id"])).split("Exchange")[1]
    )


def test_report_caps_part_files_to_preserve_filename_order(
    uncoalesced, monkeypatch, tmp_path
):
    monkeypatch.setattr(ordering, "MAX_SORTED_PARTS", 3)
    routes_df = uncoalesced.range(500).selectExpr(
        "string(id) node", "id distance", "array(string(id)) path"
    )
    write_report(routes_df, "nowhere", str(tmp_path / "report"))
    assert len(list((tmp_path / "report").glob("part-*"))) == 3
    assert read_output_lines(tmp_path / "report") == [
        f"{n},{n},{n}" for n in range(500)
    ]


def test_discard_deletes_spill_files(spark):
    spilled_df = spill(spark.range(3))
    spill_dir = Path(urlparse(spilled_df.inputFiles()[0]).path).parent
    discard(spilled_df)
    assert not spill_dir.exists() and spill_dir.parent.exists()


def test_output_path_is_under_configured_dir_and_logged(
    spark, small_tables, tmp_path, caplog
):
    session = spark.newSession()
    session.conf.set(OUTPUT_SETTING, str(tmp_path))
    with caplog.at_level(logging.INFO, "routegraph"):
        report_df = report_export(session, small_tables)
    (output_dir,) = (tmp_path / "draft-report").iterdir()
    assert (
        str(output_dir) in caplog.text
        and len(read_output_lines(output_dir)) == report_df.count()
    )


def test_checkpoint_frees_upstream_shuffles(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    first_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
    counts_df = (
        spark.range(100).groupBy(col("id") % 7).count().groupBy("count").agg(count("*"))
    )
    checkpointed_df = checkpoint(counts_df, free_shuffles=True)
    assert spark.sparkContext._jsc.sc().newShuffleId() == first_id + 2
    assert not tracker.containsShuffle(first_id) and not tracker.containsShuffle(
        first_id + 1
    )
    assert rows_by_key(checkpointed_df) == {14: 5, 15: 2}


def test_search_frees_intermediate_shuffles(spark):
    sc = spark.sparkContext._jsc.sc()
    with build_edge_layout(create_edges_df(spark, "a,b,1 b,c,1 c,d,1")) as layout:
        first_id = sc.newShuffleId()
        reached_routes(layout, "a")
    shuffle_ids = range(first_id, sc.newShuffleId())
    assert (
        sum(map(sc.env().mapOutputTracker().containsShuffle, shuffle_ids)) <= 1
    ), "that of the cached edges"


def test_spill_frees_upstream_shuffles_and_preserves_session_conf(spark):
    session = spark.newSession()
    sc = spark.sparkContext._jsc.sc()
    session.conf.set("spark.sql.session.timeZone", "America/Lima")
    conf_before = session.conf.getAll
    shuffle_prefix = f"shuffle_{sc.newShuffleId() + 1}_"
    counts_df = (
        session.range(100)
        .groupBy(col("id") % 2)
        .count()
        .select("count", current_timezone().alias("zone"))
    )
    assert spill(counts_df, free_shuffles=True).collect() == [(50, "America/Lima")] * 2
    assert session.conf.getAll == conf_before
    deadline = time.monotonic() + 10
    while (
        shuffle_prefix
        in sc.env().blockManager().diskBlockManager().getAllFiles().mkString(",")
    ):
        assert time.monotonic() < deadline
