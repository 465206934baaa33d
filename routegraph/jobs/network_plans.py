"""Jobs that write a network's region partitioning and its backbone (minimum spanning forest)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from routegraph.operators.backbone import minimum_spanning_forest
from routegraph.operators.edges import EDGE_KEY
from routegraph.operators.graph import vertices
from routegraph.operators.regions import CoarseningLevel, partition_graph
from routegraph.plans.scratch import discard
from routegraph.sources.tables import path_exists, materialize_table


def _require_new_path(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; searches may be reading it, so write each plan to a new path"
        )


def write_backbone(edges: DataFrame, path: str) -> DataFrame:
    """Write the ``minimum_spanning_forest`` of ``edges`` as a table and return it."""
    _require_new_path(edges.sparkSession, path)
    return materialize_table(minimum_spanning_forest(edges), path)


def write_regions(edges: DataFrame, base_path: str, n_regions: int) -> DataFrame:
    """Run ``partition_graph``, write three tables under ``base_path``, and return the ``nodes`` table.

    - ``nodes (node, region, is_border)``, where a border node is an endpoint of a cut link.
    - ``inner_links (src, dst, weight)``, partitioned by ``region``.
    - ``cut_links (src, dst, weight, src_region, dst_region)``.

    A link is an ordered pair of distinct nodes with the minimum weight of its edges.
    """
    _require_new_path(edges.sparkSession, base_path)
    with CoarseningLevel.of_edges(edges) as graph:
        regions = partition_graph(graph, n_regions)
        links_with_regions = graph.links()
    weight = col("weight").cast(edges.schema["weight"].dataType)
    is_cut = col("src_region") != col("dst_region")
    links = links_with_regions.withColumn("weight", weight).toDF(
        *EDGE_KEY, "weight", "src_region", "dst_region"
    )
    inner_links = links.filter(~is_cut).select(
        *EDGE_KEY, "weight", col("src_region").alias("region")
    )
    inner_links.write.partitionBy("region").parquet(f"{base_path}/inner_links")
    cut_links = materialize_table(links.filter(is_cut), f"{base_path}/cut_links")
    discard(links_with_regions)
    nodes = regions.join(
        vertices(cut_links).withColumn("is_border", lit(True)), "node", "left"
    )
    return materialize_table(nodes.fillna(False, ["is_border"]), f"{base_path}/nodes")


def read_region(spark: SparkSession, base_path: str, region: int) -> DataFrame:
    """Read one region's internal edges as input for any search. Partition pruning skips the other regions."""
    inner_links = spark.read.schema(
        "src string, dst string, weight bigint, region int"
    ).parquet(f"{base_path}/inner_links")
    return inner_links.filter(col("region") == region).drop("region")
