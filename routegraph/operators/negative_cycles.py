"""Searches that map out the effect of negative cycles instead of failing on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from routegraph.functions.routes import closes_cycle, empty_path, make_route
from routegraph.operators.edges import cheapest_edges
from routegraph.operators.graph import lookup_vertex, vertices
from routegraph.operators.search import (
    build_edge_layout,
    route_offer,
    init_routes,
    with_unreached,
)
from routegraph.plans.joins import join_endpoints
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import Relaxation

_MINUS_INFINITY = -(2**63)


def _search_min_distances(layout: EdgeLayout, sources: DataFrame) -> DataFrame:
    """Return ``(node, unbounded, distance)`` for every node reachable from ``sources``.

    A route that revisits a node contains a negative cycle. Its distance is set to minus infinity,
    which propagates like any other improvement and stops further relaxation around the cycle.
    """
    unbounded_route = make_route(lit(_MINUS_INFINITY), lit(0), empty_path())
    is_unbounded = col("route.distance") == _MINUS_INFINITY
    marked_route = when(closes_cycle(col("route.path")), unbounded_route).otherwise(
        col("route")
    )
    search = Relaxation(
        layout,
        {"route": when(is_unbounded, unbounded_route).otherwise(route_offer())},
        after=lambda state: state.withColumn("route", marked_route),
    )
    return search.settle(init_routes(sources)).select(
        "node",
        is_unbounded.alias("unbounded"),
        when(~is_unbounded, col("route.distance")).alias("distance"),
    )


def negative_cycle_reach(edges: DataFrame, source: str) -> DataFrame:
    """Return each node's reachability ``status`` from ``source`` and its ``distance``, if finite.

    A node is ``unbounded`` if it is reachable via a negative cycle, ``unreachable`` if there is
    no walk to it, and ``finite`` otherwise.
    """
    with build_edge_layout(edges, signed=True) as layout:
        distances = with_unreached(
            layout, _search_min_distances(layout, lookup_vertex(layout.edges, source))
        )
    is_unbounded = col("unbounded")
    status = (
        when(is_unbounded, "unbounded")
        .when(~is_unbounded, "finite")
        .otherwise("unreachable")
    )
    return distances.select("node", status.alias("status"), "distance")


def node_offsets(edges: DataFrame) -> DataFrame:
    """Compute each node's ``offset`` (potential): the minimum weight of any walk that ends there.

    The offset is null for nodes on, or reachable from, a negative cycle.
    """
    with build_edge_layout(edges, signed=True) as layout:
        distances = _search_min_distances(layout, vertices(layout.edges))
    return distances.select("node", col("distance").alias("offset"))


def reweight(edges: DataFrame, offsets: DataFrame) -> DataFrame:
    """Apply Johnson's reweighting, adding a non-negative ``new_weight`` that preserves shortest paths.

    Returns one row per ``(src, dst)`` pair whose endpoints both have an offset.
    """
    edges_with_offsets = join_endpoints(
        cheapest_edges(edges), offsets.filter(col("offset").isNotNull())
    )
    new_weight = col("weight") + col("src_offset") - col("dst_offset")
    return edges_with_offsets.select(
        "src",
        "dst",
        "weight",
        "src_offset",
        "dst_offset",
        new_weight.alias("new_weight"),
    )
