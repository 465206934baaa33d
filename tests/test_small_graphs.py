"""Tests for batch processing of independent graphs, covering single-task and multi-task jobs."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if, expr, spark_partition_id

from routegraph.functions.small_walks import walks_between_all, walks_from_start
from routegraph.operators.small_graphs import (
    failed_jobs,
    job_distance_matrices,
    job_reports,
)
from tests import brute_force, odd_tables
from tests.support import create_df, to_sorted_tuples, rows_by_key

IDS = st.sampled_from(["", "a", "B", "J10", "J2", "Ｊ", "🚚"])
GRAPHS = st.dictionaries(
    st.tuples(IDS, IDS), st.sampled_from([-2, -1, 0, 1, 2, 2**31 - 1]), min_size=1
)


def _build_job_input(weights, source):
    edges = [(src, dst, weight) for (src, dst), weight in weights.items()]
    job_fields = {"job_id": 7, "start_node": source, "block": 0, "n_blocks": 1}
    return edges, pa.Table.from_pylist(
        [job_fields | {"src": s, "dst": d, "weight": w} for s, d, w in edges]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(GRAPHS, IDS)
def test_single_source_walks_match_brute_force(weights, source):
    edges, job_table = _build_job_input(weights, source)
    expected = {
        node: (d, path)
        for node, (d, _, path) in brute_force.route_table(edges, source).items()
    }
    expected.pop(source, None)
    actual = walks_from_start(job_table).to_pylist()
    assert {row["node"]: (row["distance"], row["path"]) for row in actual} == expected


@settings(deadline=None, database=None, max_examples=300)
@given(GRAPHS)
def test_all_pairs_walks_match_brute_force(weights):
    edges, job_table = _build_job_input(weights, "")
    assert {
        (row["src"], row["dst"]): row["distance"]
        for row in walks_between_all(job_table).to_pylist()
    } == {
        (src, dst): distance
        for src in brute_force.nodes(edges)
        for dst, (distance, _, _) in brute_force.shortest_walks(edges, src).items()
        if dst != src
    }


@pytest.fixture(scope="module")
def jobs(spark):
    return create_df(spark, odd_tables.generate_jobs(), odd_tables.JOB_SCHEMA)


def test_splitting_sources_into_blocks_preserves_distances(jobs):
    assert to_sorted_tuples(
        job_distance_matrices(jobs, max_work=1)
    ) == to_sorted_tuples(job_distance_matrices(jobs))


def _create_ring_job_df(spark, n_nodes, more=""):
    edges_text = "".join(
        f"{node},{(node + 1) % n_nodes},1\n" for node in range(n_nodes)
    )
    return create_df(spark, [(1, "0", edges_text + more)], odd_tables.JOB_SCHEMA)


def test_large_job_is_split_across_tasks(spark):
    distances_df = job_distance_matrices(_create_ring_job_df(spark, 3000)).withColumn(
        "task", spark_partition_id()
    )
    is_correct = expr("distance = pmod(int(dst) - int(src), 3000)")
    correct_counts = [
        n_correct
        for _, n_correct in distances_df.groupBy("task")
        .agg(count_if(is_correct))
        .collect()
    ]
    assert sum(correct_counts) == 3000 * 2999 and max(correct_counts) < 0.6 * sum(
        correct_counts
    )


def test_walks_through_negative_self_loop_are_capped_at_n_nodes_minus_one_hops(spark):
    job_df = _create_ring_job_df(spark, 300, more="0,0,-5")
    expected = {str(node): node - 5 * (299 - node) for node in range(1, 300)}
    distances_df = job_distance_matrices(job_df, max_work=10**6).filter("src = '0'")
    assert rows_by_key(distances_df.select("dst", "distance")) == expected
    for row in job_reports(job_df).collect():
        path = ["0"] * (299 - int(row.node)) + list(map(str, range(int(row.node) + 1)))
        assert row.line == f"{row.node},{expected[row.node]},{'-'.join(path)}"


def test_failed_jobs_report_first_error(jobs):
    assert rows_by_key(failed_jobs(jobs)) == {
        100: ("no_edges", None, None),
        101: ("no_edges", None, None),
        102: ("no_start_node", None, None),
        106: ("too_few_fields", 2, ""),
        107: ("too_few_fields", 1, ""),
        108: ("weight_not_integer", 2, "a,b,x"),
    }
