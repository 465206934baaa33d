"""Shortest paths in the part graph, where each order links its first part to its second."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, desc, floor, least, lit, when

from routegraph.operators.graph import lookup_vertex
from routegraph.operators.report import drop_source
from routegraph.operators.search import (
    build_edge_layout,
    route_offer,
    init_routes,
    with_unreached,
)
from routegraph.plans.joins import skew_join
from routegraph.plans.loops import Relaxation
from routegraph.plans.scratch import checkpoint

PART_PREFIX, JUNCTION_PREFIX = "P", "O"
MAX_QUANTITY = 2**31 - 1
# An order is expanded into direct edges if it has at most this many first lines or second lines.
# This saves search iterations without changing the result.
MAX_DIRECT_SIDE = 8


def _get_linked_order_lines(order_lines: DataFrame) -> DataFrame:
    """Return the valid first and second lines of orders that have both, with per-order counts of each."""
    is_first = col("l_linenumber") == 1
    is_second = (col("l_linenumber") == 2) & col("l_quantity").between(0, MAX_QUANTITY)
    lines = order_lines.filter(
        col("l_partkey").isNotNull() & (is_first | is_second)
    ).select(
        col("l_orderkey").alias("order"),
        concat(lit(PART_PREFIX), col("l_partkey").cast("string")).alias("part"),
        is_first.alias("is_first"),
        when(is_second, floor("l_quantity")).otherwise(0).alias("weight"),
    )
    line_counts = lines.groupBy("order").agg(
        count_if("is_first").alias("n_first"),
        count_if(~col("is_first")).alias("n_second"),
    )
    return skew_join(
        lines, line_counts.filter(least("n_first", "n_second") > 0), "order"
    )


def _build_part_edges(lines: DataFrame) -> DataFrame:
    """Build edges connecting every first part of an order to every second part, in linear space.

    An order with many first and second lines becomes a junction node with zero-weight incoming
    edges, which avoids materializing the Cartesian product.
    """
    is_first = col("is_first")
    is_direct = least("n_first", "n_second") <= MAX_DIRECT_SIDE
    first_lines = lines.filter(is_direct & is_first).select(
        "order", col("part").alias("src")
    )
    second_lines = lines.filter(is_direct & ~is_first).select(
        "order", col("part").alias("dst"), "weight"
    )
    junction = concat(lit(JUNCTION_PREFIX), col("order").cast("string"))
    junction_edges = lines.filter(~is_direct).select(
        when(is_first, col("part")).otherwise(junction).alias("src"),
        when(is_first, junction).otherwise(col("part")).alias("dst"),
        "weight",
    )
    return (
        skew_join(first_lines, second_lines, "order")
        .drop("order")
        .unionByName(junction_edges)
    )


def part_chains(order_lines: DataFrame) -> DataFrame:
    """Return the route table from the part with the highest out-degree to every other linked part.

    ``order_lines`` has ``l_orderkey``, ``l_linenumber``, ``l_partkey`` and ``l_quantity``. Each line 1
    of an order links its part to that of each line 2, weighted by line 2's quantity rounded down.
    """
    lines = checkpoint(_get_linked_order_lines(order_lines))
    out_degrees = (
        lines.filter("is_first").groupBy("part").agg(F.sum("n_second").alias("n_links"))
    )
    top_part = out_degrees.orderBy(desc("n_links"), "part").first()
    # With no links the graph is empty, so any placeholder source gives an empty result.
    source = top_part.part if top_part else PART_PREFIX

    # Routes pass through junctions unchanged, so they rank exactly as they would with direct edges.
    candidate = when(col("dst").startswith(JUNCTION_PREFIX), col("route")).otherwise(
        route_offer()
    )
    with build_edge_layout(_build_part_edges(lines)) as layout:
        reached = Relaxation(layout, {"route": candidate}).settle(
            init_routes(lookup_vertex(layout.edges, source))
        )
    routes = with_unreached(layout, reached.select("node", "route.*"))
    return drop_source(routes, source).filter(col("node").startswith(PART_PREFIX))
