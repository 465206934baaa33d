"""Incremental table updates from batch and streaming feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routegraph.jobs.stores import EdgeStore, RouteStore
from routegraph.operators.changes import apply_changes, distances_as_of
from routegraph.operators.edges import parse_edge_lines
from routegraph.operators.report import drop_source
from routegraph.plans.scratch import new_output_path
from routegraph.queries.tables import FEED_BATCHES, HOME_HUB, network, table
from routegraph.streaming.changes import HourlyChangeCountsJob, LatestEdgeStateJob
from routegraph.streaming.edge_lines import EdgeIngestJob, IncrementalDistancesJob
from routegraph.streaming.replay import replay, split_by_time
from routegraph.streaming.requests import DailyRequestCostsJob

WEEK_ENDS = (date(2025, 3, 10), date(2025, 3, 17), date(2025, 3, 24), date(2025, 3, 31))


def edge_changes_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge change feed batches into the stored edge table in arrival order and return the result."""
    store = EdgeStore.create(
        network(spark, sf_dir), new_output_path(spark, "edge-store")
    )
    for batch in split_by_time(
        table(spark, sf_dir, "edge_changes"), "arrived_at", FEED_BATCHES
    ):
        store.merge(batch)
    store.compact()
    return store.edges()


def route_table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored routes from the change feed and return the nodes whose distance changed."""
    edges_df = network(spark, sf_dir)
    store = RouteStore.create(edges_df, HOME_HUB, new_output_path(spark, "route-store"))
    return store.refresh(apply_changes(edges_df, table(spark, sf_dir, "edge_changes")))


def weekly_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distances from the home hub as of the end of each week."""
    changes_df = table(spark, sf_dir, "edge_changes")
    return distances_as_of(network(spark, sf_dir), changes_df, HOME_HUB, WEEK_ENDS)


def stream_edge_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the hand-edited lines as a stream and return the resulting edge table."""
    job = EdgeIngestJob(spark, new_output_path(spark, "edge-ingest"))
    replay(job, table(spark, sf_dir, "inbox_lines"), FEED_BATCHES)
    return job.edges.read().drop("hour")


def stream_current_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the change stream and return the latest state of each changed edge."""
    job = LatestEdgeStateJob(spark, new_output_path(spark, "current-edges"))
    replay(job, table(spark, sf_dir, "edge_changes"), FEED_BATCHES)
    return job.links()


def stream_change_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the change stream into hourly counts, updating them for late-arriving events."""
    job = HourlyChangeCountsJob(spark, new_output_path(spark, "change-windows"))
    replay(job, table(spark, sf_dir, "edge_changes"), FEED_BATCHES)
    return job.hours()


def stream_route_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distances from the home hub before and after streaming in the hand-edited lines."""
    job = IncrementalDistancesJob(
        spark, new_output_path(spark, "route-updates"), HOME_HUB
    )
    job.begin_with(parse_edge_lines(table(spark, sf_dir, "edge_lines")))
    replay(job, table(spark, sf_dir, "inbox_lines"), FEED_BATCHES)
    initial_distances_df = job.first_distances().withColumnRenamed(
        "distance", "first_distance"
    )
    return drop_source(
        initial_distances_df.join(job.distances(), "node", "right"), HOME_HUB
    )


def stream_request_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the request stream into daily totals per origin."""
    job = DailyRequestCostsJob(
        network(spark, sf_dir), new_output_path(spark, "request-costs")
    )
    replay(job, table(spark, sf_dir, "route_requests"), FEED_BATCHES)
    return job.totals()
