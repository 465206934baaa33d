"""Measure how removing a node or an edge affects distances. Weights must be non-negative."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    desc,
    explode,
    posexplode,
    sequence,
    when,
)

from routegraph.functions.routes import get_legs
from routegraph.functions.scalars import array_literal
from routegraph.operators.requests import distinct_requests
from routegraph.operators.search import (
    distances_by_cost,
    build_edge_layout,
    reached_routes,
)
from routegraph.plans.joins import join_endpoints
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import Relaxation


def closure_impact(edges: DataFrame, source: str, closed_node: str) -> DataFrame:
    """Return ``(node, old_distance, new_distance, increase)`` for nodes affected by removing ``closed_node``.

    ``new_distance`` is null for nodes that become unreachable. Both searches run in a single loop.
    """
    is_open = (col("src") != closed_node) & (col("dst") != closed_node)
    costs = {
        "old_distance": col("weight"),
        "new_distance": when(is_open, col("weight")),
    }
    with build_edge_layout(edges) as layout:
        distances = distances_by_cost(layout, source, costs)
    old_distance = col("old_distance")
    new_distance = col("new_distance")
    affected = distances.filter(
        (col("node") != closed_node) & ~new_distance.eqNullSafe(old_distance)
    )
    return affected.withColumn("increase", new_distance - old_distance)


def _get_most_requested_route(
    routes: DataFrame, requests: DataFrame, source: str
) -> Row | None:
    """Return the route to the reachable node with the most requests from ``source``, if any."""
    source_requests = distinct_requests(requests).filter(col("src") == source)
    request_counts = (
        source_requests.filter(col("dst") != source)
        .groupBy(col("dst").alias("node"))
        .count()
    )
    return routes.join(request_counts, "node").orderBy(desc("count"), "node").first()


def _replacement_distances(
    edges: DataFrame, routes: DataFrame, path: list[str]
) -> DataFrame:
    """Return ``(leg, node, distance)`` for the nodes affected by removing each leg of ``path``.

    ``path`` is a branch of the shortest-path tree formed by ``routes``. A node's ``depth`` is the
    number of legs its route shares with the path, so removing leg ``k`` only affects nodes of depth
    ``k`` or more. Each leg's search is seeded from the edges entering that subtree and is
    restricted to it.
    """
    depth = array_size(array_intersect("path", array_literal(path, "string"))) - 1
    nodes = routes.select("node", "distance", "hops", depth.alias("depth"))
    on_path = (col("src_hops") == col("src_depth")) & (
        col("dst_hops") == col("dst_depth")
    )
    is_leg = on_path & (col("dst_depth") == col("src_depth") + 1)
    relevant_edges = (
        join_endpoints(edges, nodes)
        .filter(col("dst_depth") > 0)
        .select(
            "src",
            "dst",
            "weight",
            "src_distance",
            "src_depth",
            "dst_depth",
            is_leg.alias("is_leg"),
        )
    )
    with EdgeLayout(relevant_edges) as layout:
        entry_edges = layout.edges.filter(
            (col("src_depth") < col("dst_depth")) & ~col("is_leg")
        )
        seeds = (
            entry_edges.withColumn(
                "leg", explode(sequence(col("src_depth") + 1, "dst_depth"))
            )
            .groupBy("leg", col("dst").alias("node"))
            .agg(F.min(col("src_distance") + col("weight")).alias("distance"))
        )
        search = Relaxation(
            layout,
            {"distance": col("distance") + col("weight")},
            by=["leg"],
            where=col("dst_depth") >= col("leg"),
        )
        return search.settle(seeds)


def leg_outages(edges: DataFrame, requests: DataFrame, source: str) -> DataFrame:
    """Compute the impact of removing each leg of the most requested route from ``source``.

    Returns ``(leg, src, dst, distance, outage_distance)``: the shortest distance with and without
    the leg (null if no route remains). The result is empty if no request is routable.
    """
    with build_edge_layout(edges) as layout:
        routes = reached_routes(layout, source)
    top_route = _get_most_requested_route(routes, requests, source)
    if top_route is None:
        schema = (
            "leg int, src string, dst string, distance bigint, outage_distance bigint"
        )
        return edges.sparkSession.createDataFrame([], schema)

    is_target = col("node") == top_route.node
    route_legs = routes.filter(is_target).select(
        "distance", posexplode(get_legs(col("path")))
    )
    replacements = _replacement_distances(layout.edges, routes, top_route.path).filter(
        is_target
    )
    return route_legs.select((col("pos") + 1).alias("leg"), "col.*", "distance").join(
        replacements.select("leg", col("distance").alias("outage_distance")),
        "leg",
        "left",
    )
