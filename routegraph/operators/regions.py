"""Partition a graph into balanced regions with a small edge cut.

H. Meyerhenke, P. Sanders and C. Schulz, "Parallel Graph Partitioning for Complex Networks", 2017. Nodes are grouped
into size-constrained clusters, which are contracted into a coarser graph for as long as the graph keeps shrinking.
The nodes are then sorted by their clusters at all levels and split into equal regions. Finally, boundary nodes move
to the region that most of their edges lead to, if it has capacity. No level has to fit into a single task.

Each level is shuffled into blocks once. After that, only move requests and moves are exchanged, in packed rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    xxhash64,
)

from routegraph.functions import group_votes
from routegraph.functions.group_votes import LOTS, GroupVotingTasks
from routegraph.functions.label_rules import PropagationRule
from routegraph.functions.node_blocks import EDGES, INBOUND, NAMES, TARGETS
from routegraph.operators.edges import EDGE_KEY, reverse_edges, drop_self_loops
from routegraph.plans.blocks import BlockGraph
from routegraph.plans.joins import skew_join, union_all
from routegraph.plans.ordering import number_rows
from routegraph.plans.scratch import discard, spill
from routegraph.plans.shards import MESSAGE_SCHEMA

logger = logging.getLogger(__name__)

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(group_votes)

STEPS_PER_LEVEL = 6
# A level is coarsened again if it has at most this fraction of the previous level's nodes.
MAX_LEVEL_SHARE = 0.6
# During clustering, each node splits this many votes across its edges, which keeps hubs from dominating.
_VOTES = 1 << 20
# Blocks compare weights as unsigned integers. Flipping the sign bit preserves their signed order.
_SIGN_BIT = "shiftleft(1L, 63)"


class CoarseningLevel(BlockGraph):
    """A graph whose nodes are assigned to groups, with edges stored at both endpoints. Use as a context manager."""

    @classmethod
    def of_edges(cls, edges: DataFrame) -> CoarseningLevel:
        """The nodes and links of ``edges (src, dst, weight)``, whose weights may be negative."""
        non_null = edges.selectExpr(
            "nvl(src, dst) as src", "nvl(dst, src) as dst", "weight"
        ).dropna(subset="src")
        weights = (
            f"weight ^ {_SIGN_BIT} as weight",
            "nvl2(weight, 1, null) as has_weight",
        )
        forward = non_null.selectExpr(
            *EDGE_KEY, "if(src = dst, null, 1) as forth", "int(null) as back", *weights
        )
        backward = reverse_edges(drop_self_loops(edges)).selectExpr(
            *EDGE_KEY, "1 as back"
        )
        return cls(union_all([forward, backward]), whole_pairs=True)

    @classmethod
    def of_groups(cls, groups: DataFrame) -> CoarseningLevel:
        """Build a coarser level whose nodes are the ``groups`` of another level."""
        forward = groups.selectExpr(*EDGE_KEY, "if(src = dst, null, amount) as amount")
        return cls(forward.unionByName(reverse_edges(drop_self_loops(groups))))

    def _advance(self, compute: Callable, *parts: DataFrame) -> None:
        state = self._shards.step(compute, *parts)
        self._forget_labels()
        self._state = state

    def _hub_degrees(self) -> list[int]:
        if not self._blocks.hubs:
            return []
        subtotals = self._shards.rows(
            self._ballot.hub_links, "hub bigint, n_links bigint", self._parts(EDGES)
        )
        return [
            degree
            for _, degree in sorted(subtotals.groupBy("hub").sum("n_links").collect())
        ]

    def _hub_wishes(self, step: int) -> list[tuple[int, int, int]]:
        """Return ``(hub, preferred group, gain)`` tuples. A hub's votes span all blocks, so no task sees them all."""
        if not self._blocks.hubs:
            return []
        edges = self._parts(EDGES)
        schema = f"hub bigint, wish {self._group_type}, votes bigint, is_own boolean"
        self._advance(self._ballot.hear, edges, self._state.kept, self._state.sent)
        subtotals = self._shards.rows(
            partial(self._ballot.hub_tallies, step), schema, edges, self._state.kept
        )
        totals = subtotals.groupBy("hub", "wish", "is_own").agg(
            F.sum("votes").alias("votes")
        )
        best = F.max(struct("votes", xxhash64("wish"), "wish"))
        own_votes = expr("sum(if(is_own, votes, 0))")
        return [
            tuple(row)
            for row in totals.groupBy("hub")
            .agg(best["wish"], best["votes"] - own_votes)
            .collect()
        ]

    def regroup(
        self, members: DataFrame, capacity: int, shared_votes: int = 0
    ) -> DataFrame:
        """Run label propagation from ``members (node, size, group)`` and return a spilled ``(node, group)`` table.

        Only about half the nodes may move in each step; otherwise neighbours would swap groups indefinitely.
        """
        shards, self._group_type = self._shards, dict(members.dtypes)["group"]
        group_type = {"int": np.int32, "bigint": np.int64}[self._group_type]
        self._ballot = tasks = GroupVotingTasks(
            shards.n_shards, len(self._blocks.hubs), capacity, shared_votes, group_type
        )
        move_mask = " + ".join(
            f"shiftleft(xxhash64(node, {bit}) & 1, {bit})"
            for bit in range(STEPS_PER_LEVEL // 2 + 1)
        )
        seeds = members.selectExpr(
            "node",
            "size",
            "group",
            f"pmod(xxhash64(node), {LOTS}) lot",
            f"{move_mask} turns",
        )
        inputs = self._parts(EDGES, INBOUND, NAMES), self._seed_parts(
            PropagationRule(len(seeds.columns) - 1), seeds
        )
        self._advance(partial(tasks.seat, self._hub_degrees()), *inputs)
        edges = self._parts(EDGES)
        inbound = self._parts(INBOUND)
        for step in range(STEPS_PER_LEVEL):
            request_moves = partial(tasks.wish, step, self._hub_wishes(step))
            self._advance(request_moves, edges, self._state.kept, self._state.sent)
            responses = shards.delivered(
                shards.rows(tasks.grant, MESSAGE_SCHEMA, self._state.sent)
            )
            self._advance(tasks.move, inbound, self._state.kept, responses)
        schema = f"node {self._node_type}, group {self._group_type}"
        return spill(
            shards.rows(
                tasks.member_rows, schema, self._parts(NAMES), self._state.kept
            ),
            reader=self._spark,
        )

    def groups(self) -> DataFrame:
        """Return a spilled ``(src, dst, amount)`` table: one edge count per group pair, group sizes as self-loops."""
        parts = self._parts(EDGES), self._state.kept, self._state.sent
        subtotals = self._shards.rows(
            self._ballot.group_rows, "src bigint, dst bigint, amount bigint", *parts
        )
        return spill(
            subtotals.groupBy(*EDGE_KEY).agg(F.sum("amount").alias("amount")),
            reader=self._spark,
        )

    def links(self) -> DataFrame:
        """A spill ``(src, dst, weight, src_group, dst_group)`` of a graph's links at their least weights."""
        fields = [f"{key} {self._node_type}" for key in EDGE_KEY] + [
            f"{key}_group {self._group_type}" for key in EDGE_KEY
        ]
        schema = ", ".join([*fields, "weight bigint", "has_weight bigint"])
        parts = self._parts(EDGES, NAMES, TARGETS), self._state.kept, self._state.sent
        rows = self._shards.rows(self._ballot.link_rows, schema, *parts)
        weight = f"if(has_weight = 1, weight ^ {_SIGN_BIT}, null) as weight"
        return spill(
            rows.selectExpr(*EDGE_KEY, weight, "src_group", "dst_group"),
            reader=self._spark,
        )


def _compute_cluster_paths(
    level: CoarseningLevel, nodes: DataFrame, max_size: int
) -> DataFrame:
    """Return a spilled ``(node, address)`` table listing the clusters of ``nodes (node, size)``, coarsest first."""
    members = level.regroup(
        nodes.withColumn("group", xxhash64("node")), max_size, _VOTES
    )
    n_nodes, n_clusters = members.agg(count("*"), count_distinct("group")).first()
    logger.info("%d nodes form %d clusters", n_nodes, n_clusters)
    if 0 < n_clusters <= MAX_LEVEL_SHARE * n_nodes:
        clusters = level.groups()
        sizes = clusters.filter("src = dst").selectExpr("src as node", "amount as size")
        with CoarseningLevel.of_groups(clusters) as coarser_level:
            parent_paths = _compute_cluster_paths(coarser_level, sizes, max_size)
        joined = skew_join(members, parent_paths.toDF("group", "address"), "group")
        cluster_paths = spill(
            joined.select(
                "node", array_append("address", col("group")).alias("address")
            )
        )
        discard(clusters)
        discard(parent_paths)
    else:
        cluster_paths = spill(members.select("node", array("group").alias("address")))
    discard(members)
    return cluster_paths


def partition_graph(
    edges: DataFrame | CoarseningLevel, n_regions: int, slack_percent: int = 10
) -> DataFrame:
    """Return ``(node, region)`` for every node, with regions numbered from 1 to ``n_regions``.

    No region exceeds the average size by more than ``slack_percent``, rounded up. Regions need not be
    connected. Edges count as distinct ordered pairs, ignoring weights and self-loops. The edge cut is
    small but not necessarily minimal. The result is deterministic.

    If ``edges`` is a ``CoarseningLevel``, it retains the regions as its groups.
    """
    if n_regions < 1 or slack_percent < 0:
        raise ValueError(
            "There must be at least one region, and the slack must not be negative"
        )
    if isinstance(edges, DataFrame):
        with CoarseningLevel.of_edges(edges.withColumn("weight", lit(0))) as level:
            return partition_graph(level, n_regions, slack_percent)
    nodes = edges.nodes()
    size = lit(1).alias("size")
    n_nodes = nodes.count()
    capacity = ceil(Fraction((100 + slack_percent) * n_nodes, 100 * n_regions))
    cluster_paths = _compute_cluster_paths(
        edges, nodes.select("node", size), n_nodes // n_regions
    )
    initial_group = expr(
        f"int((position - 1) * {n_regions} div {max(n_nodes, 1)} + 1)"
    ).alias("group")
    members = edges.regroup(
        number_rows(cluster_paths, "address", "node").select(
            "node", size, initial_group
        ),
        capacity,
    )
    discard(nodes)
    discard(cluster_paths)
    return members.select("node", col("group").alias("region"))
