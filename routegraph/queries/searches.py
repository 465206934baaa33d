"""Single-source shortest-path queries and their individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count

from routegraph.functions.routes import format_path
from routegraph.jobs.cleanups import store_without_negative_cycles
from routegraph.jobs.reweighting import write_reweighted_edges
from routegraph.operators import negative_cycles, routes, search, variants
from routegraph.operators.edges import undirected_edges
from routegraph.operators.order_chains import part_chains
from routegraph.operators.report import drop_source, order_routes
from routegraph.plans.scratch import new_output_path
from routegraph.queries.tables import (
    EXCHANGE,
    HOME_HUB,
    YARD,
    network,
    signed_network,
    table,
)
from routegraph.sources.tables import materialize_table

HOP_LIMIT = 6
COSTS_PER_NODE = 3


def _load_draft_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.as_routes(table(spark, sf_dir, "draft_routes"), path="stops")


def seed_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the initial route table for the signed network, before any relaxation."""
    return routes.seed_routes(signed_network(spark, sf_dir), HOME_HUB)


def route_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's best draft route and its extensions along every outgoing edge."""
    reachable_df = _load_draft_routes(spark, sf_dir).filter(col("distance").isNotNull())
    current_df = routes.best_routes(reachable_df)
    candidates_df = routes.extend_routes(current_df, signed_network(spark, sf_dir))
    return routes.pool_routes(current_df, candidates_df).drop("hops")


def best_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lowest-cost draft route and the number of candidates for each node."""
    drafts_df = table(spark, sf_dir, "draft_routes").filter(col("node").isNotNull())
    candidates_df = drafts_df.withColumn(
        "hops", array_size("stops") - 1
    ).withColumnRenamed("stops", "path")
    best_df = routes.best_routes(candidates_df, count("*").alias("n_routes"))
    return best_df.select("node", "distance", "route_id", "path", "n_routes")


def relax_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one relaxation step on the draft routes, keeping the lowest-cost route per node."""
    return routes.relax(
        _load_draft_routes(spark, sf_dir), signed_network(spark, sf_dir)
    ).drop("hops")


def shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute shortest paths from the home hub and return the materialized route table."""
    routes_df = search.shortest_paths(network(spark, sf_dir), HOME_HUB)
    return materialize_table(routes_df, new_output_path(spark, "routes"))


def shortest_paths_signed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute shortest paths from the home hub in the signed network."""
    return search.shortest_paths(signed_network(spark, sf_dir), HOME_HUB)


def shortest_paths_hop_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cheapest short walks from a node that reaches negative cycles."""
    return search.shortest_paths(signed_network(spark, sf_dir), EXCHANGE, HOP_LIMIT)


def canonical_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return routes ordered by distance, with deterministic tie-breaking for reproducible output."""
    routes_df = search.shortest_paths(network(spark, sf_dir), HOME_HUB)
    return order_routes(drop_source(routes_df, HOME_HUB))


def undirected_shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute shortest paths from the home hub, treating every edge as undirected."""
    return search.shortest_paths(
        undirected_edges(network(spark, sf_dir)), HOME_HUB
    ).drop("hops")


def part_chain_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lowest-cost order chains from the part with the highest out-degree, sorted by distance."""
    chains_df = part_chains(table(spark, sf_dir, "lineitem"))
    return order_routes(chains_df.withColumn("path", format_path(col("path"))))


def fewest_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute minimum hop counts from the home hub using breadth-first search."""
    return variants.fewest_hops(network(spark, sf_dir), HOME_HUB)


def routes_to_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the forwarding table with the yard as the target."""
    return variants.forwarding_table(network(spark, sf_dir), YARD)


def round_trip_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the round-trip cost between the home hub and every other node."""
    return variants.round_trips(network(spark, sf_dir), HOME_HUB)


def hop_cost_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the improvements in each node's minimum cost as the hop limit increases."""
    return variants.hop_cost_tradeoff(network(spark, sf_dir), HOME_HUB)


def k_cheapest_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``COSTS_PER_NODE`` lowest distinct costs from the home hub to each node."""
    return variants.k_cheapest_costs(network(spark, sf_dir), HOME_HUB, COSTS_PER_NODE)


def negative_cycle_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which nodes negative cycles leave without a cheapest route, and the distances of the rest."""
    return negative_cycles.negative_cycle_reach(signed_network(spark, sf_dir), EXCHANGE)


def negative_cycle_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the network with rebates free of negative cycles; returns the links set aside, with their cycles."""
    output_dir = new_output_path(spark, "searchable")
    return store_without_negative_cycles(
        signed_network(spark, sf_dir), f"{output_dir}/edges", f"{output_dir}/quarantine"
    )


def nonnegative_reweighting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the signed network with non-negative weights that preserve its shortest paths."""
    output_dir = new_output_path(spark, "reweighted")
    return write_reweighted_edges(
        signed_network(spark, sf_dir), f"{output_dir}/edges", f"{output_dir}/left_out"
    )
