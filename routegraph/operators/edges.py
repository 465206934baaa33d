"""Parse and validate edges from text lines and typed tables, and transform them for graph searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when
from pyspark.sql.types import IntegralType

from routegraph.functions.edge_lines import (
    format_line_error,
    parse_edge_line,
    get_line_error_code,
    parse_edge_weight,
)
from routegraph.functions.scalars import require
from routegraph.plans.joins import skew_join

# The columns that identify an ordered pair of nodes.
EDGE_KEY = ["src", "dst"]


def parse_edges(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse edge-list lines strictly: a malformed line fails the job and is quoted in the error."""
    line = col(column)
    format_check = require(parse_edge_weight(line).isNotNull(), format_line_error(line))
    return lines.filter(format_check).select(*parse_edge_line(line))


def parse_edge_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the ``line`` column, skipping malformed lines and passing through the ``keep`` columns."""
    return lines.select(*keep, *parse_edge_line(col("line"))).filter(
        col("weight").isNotNull()
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that ``parse_edge_lines`` skips, each with its error ``reason``."""
    return lines.withColumn("reason", get_line_error_code(col("line"))).filter(
        col("reason").isNotNull()
    )


def select_edge_columns(
    table: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight"
) -> DataFrame:
    """Select, rename and cast three columns to the edge schema. The weight must have an integral type."""
    weight_type = table.select(weight).schema[0].dataType
    if not isinstance(weight_type, IntegralType):
        raise TypeError(
            f"Weight column {weight!r} is {weight_type.simpleString()}, not an integer"
        )
    return table.select(
        col(src).cast("string").alias("src"),
        col(dst).cast("string").alias("dst"),
        col(weight).cast("long").alias("weight"),
    )


def edge_error_reason(signed: bool = False) -> Column:
    """Return the reason a row from ``select_edge_columns`` is invalid, or null if it is valid.

    Negative weights are valid only if ``signed`` is true.
    """
    reason = (
        when(col("src").isNull(), "null_src")
        .when(col("dst").isNull(), "null_dst")
        .when(col("weight").isNull(), "null_weight")
    )
    return reason if signed else reason.when(col("weight") < 0, "negative_weight")


def as_edges(
    table: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight"
) -> DataFrame:
    """Convert a typed table to edges, failing the job on any null."""
    return validate_edges(select_edge_columns(table, src, dst, weight), signed=True)


def validate_edges(edges: DataFrame, signed: bool = False) -> DataFrame:
    """Pass edges through, failing the job on a null or, unless ``signed``, a negative weight."""
    reason = edge_error_reason(signed)
    error_message = format_string(
        "Invalid edge (%s): %s,%s,%s", reason, "src", "dst", "weight"
    )
    return edges.filter(require(reason.isNull(), error_message))


def usable_edges(table: DataFrame, signed: bool = False) -> DataFrame:
    """Convert a typed table to edges, skipping the rows that ``edge_error_reason`` would flag.

    The filters are simple comparisons, which allows predicate pushdown.
    """
    edges = select_edge_columns(table).filter(
        col("src").isNotNull() & col("dst").isNotNull() & col("weight").isNotNull()
    )
    return edges if signed else edges.filter(col("weight") >= 0)


def cheapest_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by ``(src, dst)``, keeping the minimum weight. Self-loops are preserved."""
    return edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Remove edges from a node to itself."""
    return edges.filter(col("src") != col("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.unionByName(reverse_edges(edges))


def bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Union the edges with reversed copies that store their ``weight`` as ``back_weight``."""
    backward = reverse_edges(edges).withColumnRenamed("weight", "back_weight")
    return edges.unionByName(backward, allowMissingColumns=True)


def bidirectional_links(edges: DataFrame) -> DataFrame:
    """Return one row per node and neighbour in either direction, for bidirectional search.

    ``weight`` is the minimum weight from ``src`` to ``dst`` and ``back_weight`` the minimum from
    ``dst`` to ``src``; one of them is null on a one-way link.
    """
    return (
        bidirectional_edges(edges)
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"), F.min("back_weight").alias("back_weight"))
    )


def drop_incident_edges(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Remove edges with an endpoint in ``nodes``. ``n_nodes`` is the row count of ``nodes``."""
    for endpoint in EDGE_KEY:
        edges = skew_join(
            edges,
            nodes.select(col("node").alias(endpoint)),
            endpoint,
            "left_anti",
            n_nodes,
        )
    return edges
