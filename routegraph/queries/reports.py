"""Queries that generate sorted route reports from edge-list text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routegraph.jobs.resumable_search import resumable_shortest_paths
from routegraph.jobs.route_report import run_lenient_route_report, run_route_report
from routegraph.operators import small_graphs
from routegraph.operators.edges import parse_edges
from routegraph.operators.routes import as_routes
from routegraph.plans.scratch import new_output_path
from routegraph.queries.tables import HOME_HUB, table
from routegraph.sources.edge_lists import write_lines
from routegraph.sources.reports import read_report, write_report
from routegraph.sources.tables import materialize_table

PAUSE_AFTER_HOPS = 3


def route_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived export to text files, run the main job on them and read its report."""
    output_dir = new_output_path(spark, "route-report")
    write_lines(table(spark, sf_dir, "edge_lines"), f"{output_dir}/edges")
    run_route_report(spark, HOME_HUB, f"{output_dir}/edges", f"{output_dir}/report")
    return read_report(spark, f"{output_dir}/report")


def route_report_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report from the export and the hand-edited additions, quarantining malformed lines."""
    output_dir = new_output_path(spark, "lenient-route-report")
    additions_df = table(spark, sf_dir, "inbox_lines").drop("written_at")
    lines_df = table(spark, sf_dir, "edge_lines").unionByName(additions_df)
    run_lenient_route_report(
        lines_df, HOME_HUB, f"{output_dir}/report", f"{output_dir}/quarantine"
    )
    return read_report(spark, f"{output_dir}/report")


def route_report_resumed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pause and resume a search, then join its report with the distances saved at the pause."""
    output_dir = new_output_path(spark, "resumed-route-report")
    edges_df = parse_edges(table(spark, sf_dir, "edge_lines"), "line")
    partial_routes_df = resumable_shortest_paths(
        edges_df, HOME_HUB, f"{output_dir}/state", PAUSE_AFTER_HOPS
    )
    final_routes_df = resumable_shortest_paths(
        edges_df, HOME_HUB, f"{output_dir}/state"
    )
    report_df = write_report(final_routes_df, HOME_HUB, f"{output_dir}/report").drop(
        "position"
    )
    return partial_routes_df.select(
        "node", col("distance").alias("saved_distance")
    ).join(report_df, "node")


def report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the draft routes as a report without validating or deduplicating them."""
    drafts_df = as_routes(table(spark, sf_dir, "draft_routes"), path="stops")
    return write_report(drafts_df, HOME_HUB, new_output_path(spark, "draft-report"))


def route_reports_per_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a report for each submitted small graph, writing failed jobs to a separate table."""
    output_dir = new_output_path(spark, "job-reports")
    jobs_df = table(spark, sf_dir, "graph_jobs")
    materialize_table(small_graphs.failed_jobs(jobs_df), f"{output_dir}/failed")
    return materialize_table(small_graphs.job_reports(jobs_df), f"{output_dir}/reports")


def job_all_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the all-pairs distance matrix for each submitted small graph."""
    return small_graphs.job_distance_matrices(table(spark, sf_dir, "graph_jobs"))
