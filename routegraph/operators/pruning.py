"""Find redundant edges that no shortest path uses. Weights must be non-negative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from routegraph.operators.edges import (
    EDGE_KEY,
    cheapest_edges,
    validate_edges,
    reverse_edges,
    drop_self_loops,
)
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import checkpoint


def _find_two_edge_detours(direct_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Find cheaper two-edge detours by joining each direct edge to first legs on ``src``, then to second legs."""
    first_legs = edges.select(
        "src", col("dst").alias("via"), col("weight").alias("first")
    )
    second_legs = edges.select(
        col("src").alias("via"), "dst", col("weight").alias("second")
    )
    partial_detours = skew_join(direct_edges, first_legs, "src").filter(
        col("first") < col("weight")
    )
    detour_weight = col("first") + col("second")
    return (
        skew_join(partial_detours, second_legs, ["via", "dst"])
        .filter(detour_weight < col("weight"))
        .select(*EDGE_KEY, "weight", detour_weight.alias("detour_weight"), "via")
    )


def _find_candidate_edges(edges: DataFrame) -> DataFrame:
    """Return edges that cost more than the minimum weight out of ``src`` plus the minimum into ``dst``.

    ``from_src`` is true if the out-degree of ``src`` is at most the in-degree of ``dst``.
    """
    edges_with_stats = edges
    for endpoint in EDGE_KEY:
        aggregates = count("*").alias(f"{endpoint}_edges"), F.min("weight").alias(
            f"{endpoint}_lightest"
        )
        edges_with_stats = skew_join(
            edges_with_stats, edges.groupBy(endpoint).agg(*aggregates), endpoint
        )
        edges_with_stats = edges_with_stats.filter(
            col(f"{endpoint}_lightest") < col("weight")
        )
    from_src = (col("src_edges") <= col("dst_edges")).alias("from_src")
    is_candidate = col("src_lightest") + col("dst_lightest") < col("weight")
    return edges_with_stats.filter(is_candidate).select(*EDGE_KEY, "weight", from_src)


def redundant_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight, detour_weight, via)`` for each pair that a two-edge detour beats.

    Each pair is examined from the end with fewer edges, so a hub's edges are never combined with
    one another and the work stays near-linear on sparse graphs.
    """
    deduped_edges = checkpoint(cheapest_edges(drop_self_loops(validate_edges(edges))))
    candidates = checkpoint(_find_candidate_edges(deduped_edges))
    from_src = col("from_src")
    forward_detours = _find_two_edge_detours(candidates.filter(from_src), deduped_edges)
    backward_detours = _find_two_edge_detours(
        reverse_edges(candidates.filter(~from_src)), reverse_edges(deduped_edges)
    )
    return (
        forward_detours.unionByName(reverse_edges(backward_detours))
        .groupBy(*EDGE_KEY, "weight")
        .agg(F.min(struct("detour_weight", "via")).alias("best"))
        .select(*EDGE_KEY, "weight", "best.*")
    )
