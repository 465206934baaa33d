"""Incrementally update shortest-path results after the graph changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from routegraph.functions.routes import (
    extend_route,
    get_penultimate_node,
    make_route,
    make_initial_route,
)
from routegraph.operators import search
from routegraph.operators.edges import EDGE_KEY, cheapest_edges, validate_edges
from routegraph.operators.graph import lookup_vertex
from routegraph.operators.route_trees import build_route_tree
from routegraph.operators.search import (
    build_edge_layout,
    search_routes,
    init_routes,
    with_unreached,
)
from routegraph.plans.joins import join_endpoints, skew_join
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.scratch import checkpoint, checkpoint_with_count, discard

# Rebuilding the layout pays off once the accumulated changes exceed this fraction of the base edges.
MAX_RECENT_SHARE = 0.5


def _with_upper_bounds(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Deduplicate edges and add ``ceiling``, the current distance of ``dst`` that a candidate must improve on."""
    upper_bounds = distances.select(
        col("node").alias("dst"), col("distance").alias("ceiling")
    )
    return skew_join(
        cheapest_edges(validate_edges(edges, signed=True)), upper_bounds, "dst", "left"
    )


@dataclass(frozen=True)
class IncrementalGraph:
    """An append-only graph whose update cost is proportional to the size of the change.

    Distances can only decrease, so previous distances remain upper bounds. Each edge stores its
    destination's bound, so a search needs no state for unchanged nodes. Weights may be negative.

    Attributes:
        base: an earlier snapshot of the edges, which is never reshuffled.
        recent_edges: the edges added since the snapshot.
        moved: ``(node, route)`` for the nodes whose distances decreased since the snapshot.
        n_recent: the combined row count of ``recent_edges`` and ``moved``.
    """

    base: EdgeLayout
    recent_edges: DataFrame | None = None
    moved: DataFrame | None = None
    n_recent: int = 0

    @classmethod
    def of(cls, edges: DataFrame, distances: DataFrame) -> IncrementalGraph:
        """Build the base layout from ``edges`` and the current ``distances (node, distance)``."""
        return cls(EdgeLayout(_with_upper_bounds(edges, distances), reusable=True))

    @property
    def is_outgrown(self) -> bool:
        """Whether rebuilding the base would be cheaper than keeping the accumulated changes."""
        return self.n_recent > MAX_RECENT_SHARE * self.base.n_edges

    def grown(self, new_edges: DataFrame, distances: DataFrame) -> IncrementalGraph:
        """Return the graph with ``new_edges`` added. The current ``distances`` need only cover their endpoints.

        The search is seeded from the new edges that improve a distance. A negative cycle raises
        ``NegativeCycleError``.
        """
        candidate = extend_route(
            make_initial_route(col("src"), col("src_distance")),
            col("dst"),
            col("weight"),
        )
        improves = coalesce(
            candidate["distance"] < col("dst_distance"),
            candidate["distance"].isNotNull(),
        )
        seeds = (
            join_endpoints(new_edges, distances, "left")
            .filter(improves)
            .select("dst", candidate)
            .toDF("node", "route")
        )
        recent_edges = _with_upper_bounds(new_edges, distances)
        if self.moved is not None:
            seeds = seeds.union(
                self.moved.select(
                    "node", make_initial_route(col("node"), col("route.distance"))
                )
            )
            recent_edges = recent_edges.unionByName(self.recent_edges)
        seeds = seeds.groupBy("node").agg(F.min("route").alias("route"))
        below_upper_bound = coalesce(
            col("route.distance") + col("weight") < col("ceiling"), lit(True)
        )
        with EdgeLayout(recent_edges, base=self.base) as layout:
            seeds = seeds.withColumn("changed", col("route.hops") > 0)
            updated_routes = search_routes(layout, seeds, where=below_upper_bound).state
        return IncrementalGraph(
            self.base,
            layout.edges,
            updated_routes,
            layout.n_edges + updated_routes.count(),
        )

    def lowered(self) -> DataFrame:
        """Return ``(node, distance)`` for the nodes whose distances decreased in the latest update."""
        return self.moved.filter(col("route.hops") > 0).select("node", "route.distance")

    def discard_changes(self) -> None:
        """Release the recent edges and distances. Call this once an updated graph has superseded this one."""
        for df in (self.recent_edges, self.moved):
            if df is not None:
                discard(df)


def _filter_valid_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the routes of at least one hop whose edges all still exist and have not increased in weight.

    The routes form a tree, so it is enough to validate each route's last edge and then drop every
    route through a node whose last edge is invalid.
    """
    parents = routes.select(
        col("node").alias("src"), col("distance").alias("src_distance")
    )
    non_root_routes = routes.filter(col("hops") > 0)
    last_edges = non_root_routes.select(
        get_penultimate_node(col("path")).alias("src"),
        col("node").alias("dst"),
        "distance",
    )
    weighted_edges = skew_join(last_edges, parents, "src", "left").join(
        edges, EDGE_KEY, "left"
    )
    is_valid = col("src_distance") + col("weight") <= col("distance")
    invalid = weighted_edges.filter(~coalesce(is_valid, lit(False))).select(
        col("dst").alias("stop")
    )
    invalid, n_invalid = checkpoint_with_count(invalid)
    if not n_invalid:
        return non_root_routes
    stops = non_root_routes.select("node", explode("path").alias("stop"))
    stale, n_stale = checkpoint_with_count(
        skew_join(stops, invalid, "stop", "left_semi", n_invalid).select("node")
    )
    return skew_join(non_root_routes, stale, "node", "left_anti", n_stale)


def _find_frontier_nodes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in ``routes (node, route)`` with an outgoing edge that may improve its destination's route.

    These are the sources of new, cheaper or tied edges, and of edges into nodes whose routes were dropped.
    """
    predecessor = get_penultimate_node(col("route.path")).alias("previous")
    joined = join_endpoints(
        edges,
        routes.select("node", "route.distance", "route.hops", predecessor),
        "left",
    )
    candidate = array(col("src_distance") + col("weight"), col("src_hops") + 1)
    current = array("dst_distance", "dst_hops")
    may_improve = (candidate < current) | (
        (candidate == current) & (col("src") != col("dst_previous"))
    )
    frontier_edges = joined.filter(
        col("src_distance").isNotNull() & (col("dst_distance").isNull() | may_improve)
    )
    return frontier_edges.select(col("src").alias("node")).distinct()


def repair_routes(routes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Update an existing route table to match a full recomputation on ``edges``.

    Routes that are still valid are retained, and the search starts only from those that can improve
    another. For large graphs, distances are updated in blocks and paths are built only after convergence.
    Weights must be non-negative.
    """
    route = make_route(col("distance"), col("hops"), col("path")).alias("route")
    with build_edge_layout(edges) as layout:
        valid = _filter_valid_routes(routes, layout.edges)
        if layout.n_edges >= search.MIN_TREE_EDGES:
            repaired = build_route_tree(
                layout.edges, source, with_unreached=True, known=valid
            )
            discard(layout.edges)
            return repaired
        retained = checkpoint(
            init_routes(lookup_vertex(layout.edges, source)).unionByName(
                valid.select("node", route)
            )
        )
        frontier, n_frontier = checkpoint_with_count(
            _find_frontier_nodes(retained, layout.edges)
        )
        seeds = skew_join(
            retained,
            frontier.withColumn("changed", lit(True)),
            "node",
            "left",
            n_frontier,
        )
        repaired = search_routes(layout, seeds.fillna(False, ["changed"])).state.select(
            "node", "route.*"
        )
    discard(retained)
    discard(frontier)
    return with_unreached(layout, repaired)
