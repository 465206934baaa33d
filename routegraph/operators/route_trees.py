"""Shortest-path trees for large graphs with non-negative weights, building each path only once.

An initial search tracks only distances and hop counts. The last edges of the shortest paths are then grouped into
levels by hop count, and each level's paths extend those of the previous level, within the same blocks.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routegraph.functions import path_levels
from routegraph.functions.label_rules import CostThenHopsRule
from routegraph.functions.node_blocks import EDGES, INBOUND, NAMES
from routegraph.plans.blocks import BlockGraph
from routegraph.plans.joins import union_all
from routegraph.plans.scratch import checkpoint, discard, spill
from routegraph.plans.shards import MESSAGE_SCHEMA

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(path_levels)

# Maximum number of checkpointed levels read by a single query plan.
MAX_UNIONED_LEVELS = 64


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    combined = checkpoint(union_all(levels))
    for level in levels:
        discard(level)
    return combined


class _RouteTree(BlockGraph):
    """A graph that reconstructs routes from its converged distances and hop counts."""

    def _levels(self, tree: DataFrame) -> list[DataFrame]:
        """Return the packed routes of all levels, each DataFrame backed by its own checkpoint."""
        levels = []
        level = self._shards.step(partial(path_levels.extend, self._blocks, 0), tree)
        for hops in count(1):
            levels.append(level.kept)
            if not level.n_sent:
                return levels
            level = self._shards.step(
                partial(path_levels.extend, self._blocks, hops), tree, level.sent
            )
            if len(levels) == MAX_UNIONED_LEVELS:
                levels = [_union_levels(levels)]

    def routes(self, with_unreached: bool) -> DataFrame:
        """Build the route table and return it as a spilled DataFrame."""
        blocks = self._blocks
        shards = self._shards
        labels = self._state.kept
        replies = shards.delivered(
            shards.rows(blocks.replies, MESSAGE_SCHEMA, self._parts(INBOUND), labels)
        )
        find_last_edges = partial(path_levels.last_edges, blocks, self._rule)
        tree = shards.step(
            find_last_edges, self._parts(EDGES, INBOUND, NAMES), labels, replies
        )
        levels = self._levels(tree.kept)
        unreached = (
            [tree.kept.where(col("tag") == path_levels.ROUTES)]
            if with_unreached
            else []
        )
        schema = StructType.fromDDL(
            f"node {self._node_type}, distance bigint, hops int, path array<{self._node_type}>"
        )
        unpack_routes = partial(path_levels.route_rows, to_arrow_schema(schema))
        routes = spill(
            union_all(levels + unreached).mapInArrow(unpack_routes, schema),
            reader=self._spark,
        )
        for df in (tree.saved, *levels):
            discard(df)
        return routes


def build_route_tree(
    edges: DataFrame,
    source: str,
    with_unreached: bool = False,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the spilled route table from ``source``, including unreachable nodes if ``with_unreached`` is set.

    The search resumes from the ``known`` routes, none of which may be better than an actual route.
    """
    seeds = edges.sparkSession.range(1, numPartitions=1).select(
        lit(source).alias("node")
    )
    seeds = seeds.selectExpr("node", "0L as distance", "0 as hops")
    if known is not None:
        seeds = seeds.union(known.select(*seeds.columns))
    with _RouteTree(edges.select("src", "dst", "weight")) as graph:
        graph.settle(CostThenHopsRule(2), seeds)
        return graph.routes(with_unreached)
