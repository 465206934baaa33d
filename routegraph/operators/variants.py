"""Single-source search variants with alternative optimality criteria. Weights must be non-negative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from routegraph.functions.label_rules import KSmallestCostsRule
from routegraph.functions.routes import extend_label, zero_distance
from routegraph.operators.edges import (
    EDGE_KEY,
    validate_edges,
    reverse_edges,
    bidirectional_links,
)
from routegraph.operators.graph import lookup_vertex
from routegraph.operators.search import (
    distances_by_cost,
    build_edge_layout,
    with_unreached,
)
from routegraph.plans.blocks import BlockGraph
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import Relaxation
from routegraph.plans.ordering import top_k_per_group
from routegraph.plans.scratch import discard, spill


def _build_seed_row(layout: EdgeLayout, source: str) -> DataFrame:
    """Return the zero-length walk as ``(node, hops, distance)``, or no rows if ``source`` is not in the graph."""
    initial_labels = {"hops": lit(0), "distance": zero_distance()}
    return lookup_vertex(layout.edges, source).withColumns(initial_labels)


def fewest_hops(edges: DataFrame, source: str) -> DataFrame:
    """Return each node's minimum ``hops`` from ``source`` and the minimum ``distance`` at that hop count."""
    candidate = extend_label(col("best"), col("weight"))
    with build_edge_layout(edges) as layout:
        seeds = _build_seed_row(layout, source).select(
            "node", struct("hops", "distance").alias("best")
        )
        reached = Relaxation(layout, {"best": candidate}).settle(seeds)
    return with_unreached(layout, reached.select("node", "best.*"))


def forwarding_table(edges: DataFrame, target: str) -> DataFrame:
    """Return each node's ``distance`` to ``target`` and the ``next_node`` on a shortest path to it.

    Ties are broken by fewest hops, so following ``next_node`` never forms a cycle, even with
    zero-weight edges.
    """
    candidate = extend_label(col("best"), col("weight")).withField(
        "next_node", col("src")
    )
    initial_label = struct(
        "distance", "hops", lit(None).cast("string").alias("next_node")
    )
    with build_edge_layout(reverse_edges(edges)) as layout:
        seeds = _build_seed_row(layout, target).select(
            "node", initial_label.alias("best")
        )
        reached = Relaxation(layout, {"best": candidate}).settle(seeds)
    return with_unreached(
        layout, reached.select("node", "best.distance", "best.next_node")
    )


def round_trips(edges: DataFrame, base: str) -> DataFrame:
    """Return the outbound, return and round-trip distances between ``base`` and every other node."""
    costs = {"out_distance": col("weight"), "back_distance": col("back_weight")}
    with EdgeLayout(bidirectional_links(validate_edges(edges))) as layout:
        distances = with_unreached(layout, distances_by_cost(layout, base, costs))
    return distances.filter(col("node") != base).withColumn(
        "round_trip", col("out_distance") + col("back_distance")
    )


def hop_cost_tradeoff(edges: DataFrame, source: str) -> DataFrame:
    """Return ``(node, hops, distance)`` for each hop limit that lowers a node's minimum cost.

    After ``k`` iterations the state holds the minimum costs using at most ``k`` edges, so the
    result is exactly each node's history of label updates.
    """
    candidate = extend_label(col("best"), col("weight"))
    appended_history = coalesce(concat("history", array("best")), array("best"))
    history = when(col("changed"), appended_history).otherwise(col("history"))
    initial_label = struct("distance", "hops")
    with build_edge_layout(edges) as layout:
        seeds = _build_seed_row(layout, source).select(
            "node", initial_label.alias("best"), array(initial_label).alias("history")
        )
        search = Relaxation(
            layout,
            {"best": candidate},
            after=lambda state: state.withColumn("history", history),
            carry=["history"],
        )
        reached = search.settle(seeds)
    return reached.select("node", inline("history")).select("node", "hops", "distance")


def k_cheapest_costs(edges: DataFrame, source: str, k: int) -> DataFrame:
    """Return ``(node, rank, distance)`` for the ``k`` smallest distinct walk costs to each node.

    Walks may revisit nodes and use more expensive parallel edges. Only the ``k`` smallest costs per
    node and weights per node pair can contribute to any node's result, so the rest are pruned.
    """
    distinct_edges = (
        validate_edges(edges)
        .select("src", "dst", "weight")
        .repartition(*EDGE_KEY)
        .distinct()
    )
    top_k_edges = spill(
        top_k_per_group(distinct_edges, k, EDGE_KEY, ["weight"]).drop("rank"),
        free_shuffles=True,
    )
    columns = [f"distance_{rank}" for rank in range(max(k, 1))]
    seed = edges.sparkSession.range(1).select(
        lit(source).alias("node"), zero_distance().alias("distance")
    )
    with BlockGraph(top_k_edges, len(columns), keep_parallel=True) as graph:
        discard(top_k_edges)
        graph.settle(KSmallestCostsRule(len(columns)), seed)
        costs = graph.labels(columns).select(
            "node", posexplode(array(*columns)).alias("place", "distance")
        )
    return costs.dropna().select("node", (col("place") + 1).alias("rank"), "distance")
