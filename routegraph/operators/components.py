"""Weakly and strongly connected components.

Label propagation uses pseudo-random ranks rather than node ids, so that ascending ids along a
chain do not force every node to update its label in every iteration.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from routegraph.functions.label_rules import MinDistanceRule
from routegraph.operators.edges import (
    bidirectional_links,
    undirected_edges,
    drop_self_loops,
)
from routegraph.operators.graph import edge_counts, vertices
from routegraph.plans.blocks import BlockGraph
from routegraph.plans.joins import join_endpoints, bloom_prefilter, skew_join, union_all
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import Relaxation
from routegraph.plans.ordering import number_rows
from routegraph.plans.scratch import checkpoint, discard, spill

# Number of label propagation steps before nodes with the same label are contracted into one.
STEPS_PER_CONTRACTION = 3


def _init_rank_labels(
    links: DataFrame, label_columns: Iterable[str], round_index: int
) -> DataFrame:
    """Initialize each of ``label_columns`` to the node's own rank; the lowest rank takes priority.

    The first round favours high-degree nodes, whose labels reach most of the graph in a few steps.
    """
    degree_priority = -col("n_edges") if round_index == 0 else lit(0).cast("long")
    node_hash = xxhash64("node", lit(round_index))
    rank = struct(
        degree_priority.alias("head_start"),
        node_hash.alias("draw"),
        col("node").alias("id"),
    )
    return (
        edge_counts(links)
        .withColumns(dict.fromkeys(label_columns, rank))
        .drop("n_edges")
    )


def _label_components(
    edges: DataFrame, leaders: DataFrame, label_column: str
) -> DataFrame:
    """Label each node with its component's minimum id and size. A node without a leader is a singleton."""
    with_leaders = vertices(edges).join(leaders, "node", "left")
    members = checkpoint(
        with_leaders.select("node", coalesce("leader", "node").alias("leader"))
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias(label_column), F.count("*").alias(f"{label_column}_size")
    )
    return skew_join(members, components, "leader").drop("leader")


def _find_leaders_by_contraction(links: DataFrame, round_index: int = 0) -> DataFrame:
    """Return ``(node, leader)`` with one leader per weak component. ``links`` must list both directions.

    Each contraction shrinks the graph by a constant factor, so even a long chain takes only a
    logarithmic number of steps.
    """
    with EdgeLayout(drop_self_loops(links).distinct()) as layout:
        seeds = _init_rank_labels(layout.edges, ["label"], round_index)
        result = Relaxation(layout, {"label": col("label")}).run(
            seeds, STEPS_PER_CONTRACTION
        )
    leaders = result.state.select("node", col("label.id").alias("leader"))
    if result.settled:
        return leaders
    contracted = join_endpoints(layout.edges, leaders).select(
        col("src_leader").alias("src"), col("dst_leader").alias("dst")
    )
    contracted = spill(drop_self_loops(contracted))
    parent_leaders = _find_leaders_by_contraction(contracted, round_index + 1).toDF(
        "leader", "higher"
    )
    discard(contracted)
    return checkpoint(
        skew_join(leaders, parent_leaders, "leader", "left").select(
            "node", coalesce("higher", "leader").alias("leader")
        )
    )


def weak_component_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)``, where the leader is an arbitrary representative of the weak component."""
    return _find_leaders_by_contraction(undirected_edges(edges.select("src", "dst")))


def weak_components(edges: DataFrame) -> DataFrame:
    """Return weakly connected components as ``(node, island, island_size)``, labelled by minimum node id."""
    return _label_components(edges, weak_component_leaders(edges), "island")


def strong_component_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` with one leader per strong component. Singletons may be omitted.

    Each node is labelled with the minimum rank ``upstream`` and ``downstream`` of it. If both ranks
    belong to the same node, it is in that node's component. Members of a component share both labels,
    so edges between nodes with different labels are dropped before the next round.
    """
    directions = ["upstream", "downstream"]
    is_resolved = col("upstream") == col("downstream")
    # With zero weights, the shortest-distance search propagates the minimum rank.
    links = spill(
        bidirectional_links(
            drop_self_loops(edges).withColumn("weight", col("weight") * 0)
        ),
        free_shuffles=True,
    )
    resolved = []
    for round_index in count():
        ranks = number_rows(
            _init_rank_labels(links, ["rank"], round_index).select("rank.*"),
            "head_start",
            "draw",
            "id",
        )
        with BlockGraph(links) as graph:
            graph.settle(
                MinDistanceRule(len(directions)),
                ranks.select("id", "position", "position").toDF("node", *directions),
            )
            labels = graph.labels(directions)
        leaders = ranks.select("position", "id").toDF("upstream", "leader")
        resolved.append(
            spill(
                skew_join(labels.filter(is_resolved), leaders, "upstream").select(
                    "node", "leader"
                )
            )
        )
        unresolved = labels.filter(~is_resolved).select(
            "node", struct(*directions).alias("labels")
        )
        candidate_links = bloom_prefilter(
            links, unresolved.select(col("node").alias("src")), ["src"]
        )
        same_label_links = join_endpoints(candidate_links, unresolved).filter(
            col("src_labels") == col("dst_labels")
        )
        previous_links = links
        links = spill(same_label_links.select(*links.columns))
        for table in (previous_links, labels, ranks):
            discard(table)
        if links.isEmpty():
            discard(links)
            return union_all(resolved)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return strongly connected components as ``(node, component, component_size, has_exit)``.

    Components are labelled by minimum node id. ``has_exit`` is false for a sink component, which no edge leaves.
    """
    members = checkpoint(
        _label_components(edges, strong_component_leaders(edges), "component")
    )
    with_components = join_endpoints(
        edges.select("src", "dst"), members.select("node", "component")
    )
    exits = (
        with_components.filter(col("src_component") != col("dst_component"))
        .select(col("src_component").alias("component"), lit(True).alias("has_exit"))
        .distinct()
    )
    flagged = skew_join(members, exits, "component", "left").fillna(False, ["has_exit"])
    return flagged.select("node", "component", "component_size", "has_exit")
