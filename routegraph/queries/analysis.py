"""Shortest-path dependency analysis and the impact of network failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routegraph.operators import analysis, dominators, outages, walks
from routegraph.operators.search import build_edge_layout, reached_routes
from routegraph.queries.tables import (
    BUSIEST_HUB,
    HOME_HUB,
    network,
    signed_network,
    table,
)

BAND_WIDTH = 100


def _positive_weight_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the network without zero-weight edges, so the number of shortest paths is finite."""
    return network(spark, sf_dir).filter(col("weight") > 0)


def edge_slack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weight reduction each edge needs to lie on a shortest path from the home hub."""
    return analysis.edge_slack(network(spark, sf_dir), HOME_HUB)


def distance_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of node distances from the home hub, with the cumulative share of nodes."""
    return analysis.distance_bands(network(spark, sf_dir), HOME_HUB, BAND_WIDTH)


def route_tree_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest-path tree rooted at the home hub, with each node's subtree size."""
    with build_edge_layout(network(spark, sf_dir)) as layout:
        return analysis.tree_loads(reached_routes(layout, HOME_HUB))


def cheapest_route_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the shortest paths from the home hub to each node."""
    return analysis.route_counts(_positive_weight_network(spark, sf_dir), HOME_HUB)


def start_betweenness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's betweenness centrality over shortest paths from the listed start nodes."""
    return analysis.betweenness(
        _positive_weight_network(spark, sf_dir), table(spark, sf_dir, "start_nodes")
    )


def route_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each draft route exists in the network, matches its stated distance and is optimal."""
    drafts_df = table(spark, sf_dir, "draft_routes")
    return walks.audit_routes(drafts_df, signed_network(spark, sf_dir), HOME_HUB)


def hub_closure_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nodes whose distance increases, or that become unreachable, if the busiest hub closes."""
    return outages.closure_impact(network(spark, sf_dir), HOME_HUB, BUSIEST_HUB)


def route_edge_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the replacement-path distance for each edge of the most requested route from the home hub."""
    requests_df = table(spark, sf_dir, "route_requests")
    return outages.leg_outages(network(spark, sf_dir), requests_df, HOME_HUB)


def single_points_of_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's immediate dominator from the home hub and the number of nodes it dominates."""
    return dominators.single_points_of_failure(network(spark, sf_dir), HOME_HUB)
