"""Find dominators (single points of failure): nodes on every path from a source to a destination.

Any one path contains all of a destination's dominators, so we take its path in a BFS tree and track
one bit per node on it. Each incoming edge clears the bits of the nodes that do not dominate the edge's
source, and the remaining bits identify the dominators. This is the data-flow formulation by
F. E. Allen and J. Cocke, 1972, with set sizes bounded by the path length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    call_function,
    col,
    count,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
)

from routegraph.functions.label_rules import BitsetIntersectionRule
from routegraph.functions.routes import get_last_node
from routegraph.operators.edges import EDGE_KEY, drop_self_loops
from routegraph.operators.search import build_edge_layout, reached_routes
from routegraph.plans.blocks import BlockGraph
from routegraph.plans.joins import join_endpoints
from routegraph.plans.scratch import checkpoint, discard, spill

WORD_BITS = 62


def _low_bits_mask(n_bits: Column, word_index: int) -> Column:
    """Return one word of the bitset whose lowest ``n_bits`` bits are set."""
    bits_in_word = least(
        greatest(n_bits - word_index * WORD_BITS, lit(0)), lit(WORD_BITS)
    )
    return call_function("shiftleft", lit(1).cast("long"), bits_in_word) - 1


def find_dominators(edges: DataFrame, source: str) -> DataFrame:
    """Return ``(node, stops)``: the strict dominators of each reachable node, in path order."""
    with build_edge_layout(
        drop_self_loops(edges).withColumn("weight", lit(0))
    ) as layout:
        tree = reached_routes(layout, source).select("node", "hops", "path")
    n_words = (tree.agg(F.max("hops")).first()[0] or 0) // WORD_BITS + 1
    word_columns = {f"word_{index}": index for index in range(n_words)}

    # Two tree paths share only a prefix, and only nodes in that prefix can dominate both endpoints.
    n_shared = array_size(array_intersect("src_path", "dst_path"))
    links = spill(
        join_endpoints(layout.edges, tree).select(
            *EDGE_KEY, n_shared.alias("n_shared"), "dst_hops"
        )
    )
    initial_masks = (
        _low_bits_mask(col("hops") + 1, word_index).alias(name)
        for name, word_index in word_columns.items()
    )
    with BlockGraph(links, n_words) as graph:
        graph.settle(
            BitsetIntersectionRule(n_words, WORD_BITS),
            tree.select("node", *initial_masks),
        )
        bitsets = graph.labels(list(word_columns))

    def is_dominator(_: Column, position: Column) -> Column:
        return (
            getbit(
                array(*word_columns)[floor(position / WORD_BITS)], position % WORD_BITS
            )
            == 1
        )

    dominators = F.filter(F.slice("path", 1, col("hops")), is_dominator)
    # Left join because a source that reaches no other node has no links, and therefore no bitset.
    result = checkpoint(
        tree.join(bitsets, "node", "left").select("node", dominators.alias("stops"))
    )
    for table in (layout.edges, links, bitsets):
        discard(table)
    return result


def single_points_of_failure(edges: DataFrame, source: str) -> DataFrame:
    """Return ``(node, gateway, n_cut_off)`` for each node reachable from ``source``, excluding ``source``.

    ``gateway`` is the node's immediate dominator. ``n_cut_off`` is the number of other nodes that
    would become unreachable if the node were removed.
    """
    dominators = find_dominators(edges, source)
    dominated_counts = (
        dominators.select(explode("stops").alias("node"))
        .groupBy("node")
        .agg(count("*").alias("n_cut_off"))
    )
    gateways = dominators.filter(col("node") != source).select(
        "node", get_last_node(col("stops")).alias("gateway")
    )
    return gateways.join(dominated_counts, "node", "left").fillna(0, ["n_cut_off"])
