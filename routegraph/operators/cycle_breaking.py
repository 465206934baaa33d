"""Find a minimal set of links whose removal leaves a graph without negative cycles.

Adding an offset per node to the weights out of it, and taking it from those into it, changes no cycle's
sum. The links that such a shift brings to 0 or more cannot form a negative cycle, and are *kept*. Each
link that is still below 0 is a *suspect*. It either closes a negative cycle with kept links and is
removed, or a further shift makes it a kept one. A kept link never becomes a suspect again, so each cycle
remains valid evidence. No piece of the graph has to fit into one task.

Suspects are tried in turns, within their strong components, and no node takes part in more than a few of their
searches at once. So the state stays a small multiple of the nodes, however many suspects reach however far.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    reverse,
    struct,
    xxhash64,
    zeroifnull,
)

from routegraph.functions.routes import make_initial_route
from routegraph.operators.components import strong_component_leaders
from routegraph.operators.edges import EDGE_KEY, reverse_edges
from routegraph.operators.search import build_edge_layout, route_offer, init_routes
from routegraph.operators.walks import price_walks
from routegraph.plans.joins import join_endpoints, skew_join, union_all
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import Relaxation
from routegraph.plans.ordering import top_k_per_group
from routegraph.plans.scratch import discard, spill

SEARCHES_PER_NODE = 16
# Routes that stay negative for more hops than this are assumed to traverse overlapping negative cycles.
MAX_FIRST_STEPS = 24


def _stays_negative() -> Column:
    """Check whether a route is still negative after its next edge; only such routes require reweighting."""
    return col("route.distance") + col("weight") < 0


def _reweight_links(links: DataFrame, routes: DataFrame) -> DataFrame:
    """Reweight and spill ``links``, using each node's minimum distance in ``routes`` as its potential."""
    potentials = routes.groupBy("node").agg(F.min("route.distance").alias("offset"))
    weight = col("weight") + zeroifnull("src_offset") - zeroifnull("dst_offset")
    return spill(
        join_endpoints(links, potentials, "left")
        .withColumn("weight", weight)
        .select(*links.columns)
    )


def _search_acyclic_routes(layout: EdgeLayout) -> DataFrame:
    """Search from all negative links at once, without letting a route revisit a node.

    This resolves ordinary negative links in one pass. Returns no routes unless the search converges
    within ``MAX_FIRST_STEPS``.
    """
    starts = (
        layout.edges.filter("weight < 0").select(col("src").alias("node")).distinct()
    )
    is_unvisited = ~array_contains("route.path", col("dst"))
    search = Relaxation(
        layout, {"route": route_offer()}, where=_stays_negative() & is_unvisited
    )
    result = search.run(init_routes(starts), MAX_FIRST_STEPS)
    return result.state.filter(lit(result.settled))


def _build_cycle_witnesses(
    df: DataFrame, return_path_column: str, cycle_weight: Column
) -> DataFrame:
    """Spill and return each row's ``link`` and the cycle it forms with the path in ``return_path_column``."""
    cycle = array_prepend(return_path_column, col("link.src")).alias("cycle")
    return spill(
        df.select("link.src", "link.dst", cycle, cycle_weight.alias("cycle_weight"))
    )


def _confirm_negative_cycles(
    links: DataFrame, candidates: DataFrame, return_path: Column
) -> DataFrame:
    """Return witnesses for candidates whose ``return_path`` closes a negative cycle over non-negative links."""
    walks = candidates.select(
        struct(*EDGE_KEY).alias("link"), "weight", return_path.alias("stops")
    )
    cycle_weight = col("weight") + zeroifnull("cost")
    cycles = (
        price_walks(walks, links.filter("weight >= 0"), "link")
        .filter("n_missing = 0")
        .filter(cycle_weight < 0)
    )
    return _build_cycle_witnesses(cycles, "stops", cycle_weight)


def _find_cycles_from_routes(links: DataFrame, routes: DataFrame) -> DataFrame:
    """Find negative cycles in existing ``routes`` without another search.

    Each candidate is a back edge into the route to its ``src``, and the return path is often all non-negative links.
    """
    path = col("route.path")
    return_path = F.slice(
        path, array_position(path, col("dst")).cast("int"), array_size(path)
    )
    candidates = skew_join(
        links.filter("weight < 0"), routes.withColumnRenamed("node", "src"), "src"
    )
    return _confirm_negative_cycles(links, candidates, return_path)


def _restrict_to_candidate_components(links: DataFrame) -> DataFrame:
    """Spill and return the links within strong components that contain a candidate, with their ``component``."""
    with_leaders = join_endpoints(links, strong_component_leaders(links), "left")
    src_component, dst_component = (
        coalesce(f"{endpoint}_leader", endpoint) for endpoint in EDGE_KEY
    )
    internal = with_leaders.filter(src_component == dst_component).select(
        *EDGE_KEY, "weight", src_component.alias("component")
    )
    return spill(
        skew_join(
            internal,
            internal.filter("weight < 0").select("component").distinct(),
            "component",
            "left_semi",
        )
    )


def _find_cycles_via_pivot(links: DataFrame, round_index: int) -> DataFrame:
    """Find candidates that close a negative cycle even when the return path goes via a random pivot.

    These candidates have the largest searches, and one search to and from a pivot per component covers them all.
    """
    retained = links.filter("weight >= 0")
    pivot = F.min(struct(xxhash64(*EDGE_KEY, lit(round_index)), "src"))["src"].alias(
        "node"
    )
    pivots = (
        retained.groupBy("component")
        .agg(pivot)
        .select("node", explode(lit([False, True])).alias("backward"))
    )
    bidirectional = retained.withColumn("backward", lit(False)).union(
        reverse_edges(retained).withColumn("backward", lit(True))
    )
    with EdgeLayout(bidirectional, ["backward"]) as layout:
        routes = Relaxation(layout, {"route": route_offer()}, by=["backward"]).settle(
            init_routes(pivots)
        )
    candidates = links.filter("weight < 0")
    for endpoint, backward in (("dst", True), ("src", False)):
        paths = routes.filter(col("backward") == backward).select("node", "route.path")
        candidates = skew_join(
            candidates, paths.toDF(endpoint, f"{endpoint}_path"), endpoint
        )
    # Splice the paths to and from the pivot at their first common node.
    to_pivot = reverse("dst_path")
    from_pivot = col("src_path")
    splice_at = [
        array_position(path, array_intersect(to_pivot, from_pivot)[0]).cast("int")
        for path in (to_pivot, from_pivot)
    ]
    return_path = concat(
        F.slice(to_pivot, 1, splice_at[0] - 1),
        F.slice(from_pivot, splice_at[1], array_size(from_pivot)),
    )
    witnesses = _confirm_negative_cycles(links, candidates, return_path)
    discard(layout.edges)
    discard(routes)
    return witnesses


def _seed_candidate_routes(links: DataFrame, round_index: int) -> DataFrame:
    """Seed ``(link, node, route)`` at each candidate's ``dst``. The leading hash in ``link`` sets its rank."""
    link = struct(xxhash64(*EDGE_KEY, lit(round_index)).alias("draw"), *EDGE_KEY).alias(
        "link"
    )
    route = make_initial_route(col("dst"), col("weight")).alias("route")
    return links.filter("weight < 0").select(link, col("dst").alias("node"), route)


def _search_negative_routes(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extend candidates along non-negative links while their distance stays negative.

    Returns ``(link, node, route)``, limited to the first ``SEARCHES_PER_NODE`` candidates per node by rank.
    """

    def limit_per_node(df: DataFrame) -> DataFrame:
        return top_k_per_group(df, SEARCHES_PER_NODE, ["node"], ["link"]).drop("rank")

    with EdgeLayout(links.filter("weight >= 0"), searches=SEARCHES_PER_NODE) as layout:
        search = Relaxation(
            layout,
            {"route": route_offer()},
            by=["link"],
            where=_stays_negative(),
            trim=limit_per_node,
        )
        routes = search.run(limit_per_node(candidates)).state
    discard(layout.edges)
    return routes


def _find_truncated_searches(
    links: DataFrame, candidates: DataFrame, routes: DataFrame
) -> DataFrame:
    """Spill and return each ``link`` whose search was cut off by the per-node cap and cannot rule out a cycle."""
    extensions = skew_join(
        links.filter("weight >= 0"), routes.withColumnRenamed("node", "src"), "src"
    )
    expected = (
        extensions.filter(_stays_negative())
        .select("link", "dst")
        .union(candidates.select("link", "node"))
    )
    missing = skew_join(
        expected.toDF("link", "node"),
        routes.select("link", "node"),
        ["link", "node"],
        "left_anti",
    )
    return spill(missing.select("link").distinct())


def _filter_non_conflicting(routes: DataFrame, excluded_links: DataFrame) -> DataFrame:
    """Return the routes of safe candidates that do not lower the ``src`` potential of an earlier-ranked safe one.

    A candidate is safe if it is not in ``excluded_links``, but two safe links may still form a negative cycle
    together. Resolving conflicts by rank ensures that reweighting makes at least the first one non-negative.
    """
    safe_routes = skew_join(routes, excluded_links, "link", "left_anti")
    first_by_src = safe_routes.groupBy(col("link.src").alias("node")).agg(
        F.min("link").alias("first")
    )
    deferred = (
        skew_join(safe_routes, first_by_src, "node")
        .filter(col("first") < col("link"))
        .select("link")
    )
    return skew_join(safe_routes, deferred.distinct(), "link", "left_anti")


def _find_cycles_in_rounds(links: DataFrame) -> list[DataFrame]:
    """Run rounds until the spilled ``links`` contain no candidates, and return each round's witness cycles."""
    removed = []
    for round_index in count():
        candidates = _seed_candidate_routes(links, round_index)
        if candidates.isEmpty():
            discard(links)
            return removed
        routes = _search_negative_routes(links, candidates)
        cycles = routes.filter(col("node") == col("link.src"))
        truncated = _find_truncated_searches(links, candidates, routes)
        removed.append(
            _build_cycle_witnesses(cycles, "route.path", col("route.distance"))
        )
        remaining = links.join(removed[-1], EDGE_KEY, "left_anti")
        if not truncated.isEmpty():
            removed.append(_find_cycles_via_pivot(remaining, round_index))
            remaining = remaining.join(removed[-1], EDGE_KEY, "left_anti")
        previous_links = links
        links = _reweight_links(
            remaining,
            _filter_non_conflicting(routes, cycles.select("link").union(truncated)),
        )
        for table in (previous_links, routes, truncated):
            discard(table)


def cycle_closing_links(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight, cycle, cycle_weight)`` for each link to remove; none without negative cycles.

    A link is a pair of nodes at its least weight, loops included. Its ``cycle`` begins with the link,
    returns to ``src`` along links that are not removed, and has a sum below 0. So no single link can be
    put back, though another set may be smaller. The result is the same on every run.
    """
    with build_edge_layout(edges, signed=True) as layout:
        routes = _search_acyclic_routes(layout)
    links = _reweight_links(layout.edges, routes)
    removed = [_find_cycles_from_routes(links, routes)]
    remaining = links.join(removed[0], EDGE_KEY, "left_anti")
    if not remaining.filter("weight < 0").isEmpty():
        removed += _find_cycles_in_rounds(_restrict_to_candidate_components(remaining))
    discard(links)
    return layout.edges.join(union_all(removed), EDGE_KEY)
