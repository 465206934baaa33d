"""Reweight and store a graph for searches that require non-negative weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routegraph.operators.negative_cycles import node_offsets, reweight
from routegraph.sources.tables import raise_if_exists, materialize_table


def write_reweighted_edges(
    edges: DataFrame, table_path: str, excluded_nodes_path: str, overwrite: bool = False
) -> DataFrame:
    """Write and return the reweighted edges, and list the nodes lost to negative cycles."""
    raise_if_exists(
        edges.sparkSession, table_path, excluded_nodes_path, overwrite=overwrite
    )
    offsets = node_offsets(edges)
    materialize_table(
        offsets.filter(col("offset").isNull()).select("node"),
        excluded_nodes_path,
        overwrite,
    )
    return materialize_table(reweight(edges, offsets), table_path, overwrite)
