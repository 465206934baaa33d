"""Single-source shortest paths, and the search primitives that other operators build on.

A search takes at most one iteration more than the highest hop count of any shortest path. No node's
distance is treated as final during the search, so negative weights are supported.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from routegraph.errors import NegativeCycleError
from routegraph.functions.routes import (
    closes_cycle,
    extend_route,
    make_initial_route,
    zero_distance,
)
from routegraph.operators.edges import cheapest_edges, validate_edges
from routegraph.operators.graph import lookup_vertex, vertices
from routegraph.operators.route_trees import build_route_tree
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import RelaxationResult, Relaxation
from routegraph.plans.scratch import discard, checkpoint_with_metrics

# Minimum edge count at which building each path only once is worth running twice as many Spark jobs.
MIN_TREE_EDGES = 1_000_000


def build_edge_layout(
    edges: DataFrame, signed: bool = False, searches: int = 1
) -> EdgeLayout:
    """Build a search layout from the minimum-weight edge of each ``(src, dst)`` pair.

    A negative weight fails the job unless ``signed`` is set, because most searches do not detect
    negative cycles and would never terminate on one.
    """
    return EdgeLayout(cheapest_edges(validate_edges(edges, signed)), searches=searches)


def init_routes(nodes: DataFrame) -> DataFrame:
    """Add an initial ``route`` that starts at each row's ``node``."""
    return nodes.withColumn("route", make_initial_route(col("node")))


def route_offer() -> Column:
    """Return the candidate route formed by extending the state's ``route`` along the joined edge."""
    return extend_route(col("route"), col("dst"), col("weight"))


def search_routes(
    layout: EdgeLayout,
    seeds: DataFrame,
    max_steps: int | None = None,
    where: Column | None = None,
) -> RelaxationResult:
    """Compute each node's best ``route`` from ``seeds`` by relaxing the edges that satisfy ``where``.

    A route that revisits a node can only be an improvement if it contains a negative cycle, so the
    first such route raises ``NegativeCycleError``.
    """
    has_cycle = closes_cycle(col("route.path"))
    result = Relaxation(layout, {"route": route_offer()}, where=where).run(
        seeds, max_steps, has_cycle
    )
    if not result.settled:
        path = result.state.filter(has_cycle).agg(F.min("route.path")).first()[0]
        if path is not None:
            raise NegativeCycleError(path[path.index(path[-1]) :])
    return result


def reached_routes(layout: EdgeLayout, source: str) -> DataFrame:
    """Return the route table for the nodes reachable from ``source``."""
    if (
        layout.n_edges >= MIN_TREE_EDGES
        and layout.edges.filter("weight < 0").count() == 0
    ):
        return build_route_tree(layout.edges, source)
    seeds = init_routes(lookup_vertex(layout.edges, source))
    return search_routes(layout, seeds).state.select("node", "route.*")


def search_distances(layout: EdgeLayout, seeds: DataFrame) -> DataFrame:
    """Compute each node's shortest ``distance`` from ``seeds``, avoiding the cost of tracking paths."""
    return Relaxation(layout, {"distance": col("distance") + col("weight")}).settle(
        seeds
    )


def distances_by_cost(
    layout: EdgeLayout, source: str, costs: Mapping[str, Column]
) -> DataFrame:
    """Search under several cost models at once, returning one distance column per model.

    ``costs`` maps a column name to an edge cost, which must be non-negative, or null to exclude the edge.
    A node is included if it is reachable under any model.
    """
    seeds = lookup_vertex(layout.edges, source).withColumns(
        dict.fromkeys(costs, zero_distance())
    )
    candidates = {name: col(name) + cost for name, cost in costs.items()}
    return Relaxation(layout, candidates).settle(seeds)


def distances_from(layout: EdgeLayout, source: str) -> DataFrame:
    """Return the shortest ``distance`` to each node reachable from ``source``."""
    return distances_by_cost(layout, source, {"distance": col("weight")})


def with_unreached(layout: EdgeLayout, reached: DataFrame) -> DataFrame:
    """Add a row of nulls for each graph node missing from ``reached``."""
    return vertices(layout.edges).join(reached, "node", "left")


def _search_without_hop_limit(edges: DataFrame, source: str) -> DataFrame:
    """The whole route table. Blocks merge parallel edges and know all nodes, so a large graph is shuffled once."""
    metrics = count("*").alias("all"), count_if(col("weight") < 0).alias("negative")
    validated, counts = checkpoint_with_metrics(
        validate_edges(edges, signed=True).select("src", "dst", "weight"), *metrics
    )
    if counts["all"] >= MIN_TREE_EDGES and not counts["negative"]:
        routes = build_route_tree(validated, source, with_unreached=True)
        discard(validated)
        return routes
    with build_edge_layout(validated, signed=True) as layout:
        discard(validated)
        return with_unreached(layout, reached_routes(layout, source))


def shortest_paths(
    edges: DataFrame, source: str, max_hops: int | None = None
) -> DataFrame:
    """Return the route table of shortest paths from ``source`` to every node. Weights may be negative.

    Ties are broken by hop count and then by lexicographic path order, so the result is
    deterministic. If the source is not in the graph, every node is unreachable.

    Without ``max_hops``, a negative cycle reachable from the source raises ``NegativeCycleError``.
    With it, the result is the minimum-weight walk of at most that many edges, which may repeat nodes.
    """
    if max_hops is not None and max_hops < 0:
        raise ValueError("max_hops must not be negative")
    if max_hops is None:
        return _search_without_hop_limit(edges, source)
    with build_edge_layout(edges, signed=True) as layout:
        seeds = init_routes(lookup_vertex(layout.edges, source))
        result = Relaxation(layout, {"route": route_offer()}).run(seeds, max_hops)
        return with_unreached(layout, result.state.select("node", "route.*"))
