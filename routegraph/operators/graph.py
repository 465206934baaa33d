"""Compute a graph's vertices, degrees and adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from routegraph.plans.joins import skew_join
from routegraph.plans.layout import partition_count
from routegraph.plans.ordering import number_rows_per_group
from routegraph.plans.scratch import checkpoint, checkpoint_with_count
from routegraph.plans.sessions import rebind_to_session, loop_session

# Theta sketches of 2**14 entries have a standard error of 0.8% and are exact below that size.
_SKETCH_LOG_SIZE = 14
# Approximate memory cost of an edge, in plain rows, across the hash tables for its pair and both endpoints.
_COUNTING_COST_PER_EDGE = 12


def endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into two ``(node)`` rows, one per endpoint."""
    return edges.select(explode(array("src", "dst")).alias("node"))


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct nodes, including those with only incoming edges."""
    return endpoints(edges).distinct()


def lookup_vertex(edges: DataFrame, node: str) -> DataFrame:
    """Return the ``vertices`` row for ``node``, or an empty DataFrame if it is not in the graph."""
    return endpoints(edges).filter(col("node") == node).limit(1)


def vertex_count(edges: DataFrame) -> DataFrame:
    """Return a single row with the exact vertex count, ``n_vertices``."""
    return vertices(edges).agg(count("*").alias("n_vertices"))


def filter_to_graph_nodes(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the rows whose ``node`` is an endpoint of at least one edge."""
    return skew_join(df, vertices(edges), "node", "left_semi")


def edge_counts(edges: DataFrame) -> DataFrame:
    """Return each node's total degree (incoming plus outgoing edges) as ``n_edges``."""
    return endpoints(edges).groupBy("node").agg(count("*").alias("n_edges"))


def _repartition_by_pair(edges: DataFrame) -> DataFrame:
    """Repartition by ``(src, dst)`` in a separate session, with enough partitions to bound the groups per task.

    Most pairs are unique, so partial aggregation before the shuffle would only waste memory in the scan tasks.
    """
    spark = edges.sparkSession
    session = loop_session(
        spark, partition_count(spark, edges.count() * _COUNTING_COST_PER_EDGE)
    )
    return rebind_to_session(edges.select("src", "dst", "weight"), session).repartition(
        "src", "dst"
    )


def _pair_ends(edges: DataFrame) -> DataFrame:
    """Return each distinct pair's statistics twice: for its source (``outgoing``) and for its destination."""
    pair_stats = edges.groupBy("src", "dst").agg(
        count("*").alias("n_rows"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )
    per_endpoint = pair_stats.select(
        "*", posexplode(array("src", "dst")).alias("end", "node")
    )
    return per_endpoint.withColumn("outgoing", col("end") == 0)


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_rows")).otherwise(0))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Count each node's outgoing and incoming edges and its distinct neighbours in each direction."""
    is_outgoing = col("outgoing")
    degrees = (
        _pair_ends(_repartition_by_pair(edges))
        .groupBy("node")
        .agg(
            _count_rows_where(is_outgoing).alias("out_edges"),
            _count_rows_where(~is_outgoing).alias("in_edges"),
            count_if(is_outgoing).alias("out_neighbors"),
            count_if(~is_outgoing).alias("in_neighbors"),
        )
    )
    return rebind_to_session(checkpoint(degrees), edges.sparkSession)


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return a single row of exact graph statistics for sizing a search."""
    is_outgoing = col("outgoing")
    weight_range = F.min("min_weight").alias("min_weight"), F.max("max_weight").alias(
        "max_weight"
    )
    per_node = (
        _pair_ends(_repartition_by_pair(edges))
        .groupBy("node")
        .agg(
            _count_rows_where(is_outgoing).alias("n_edges"),
            count_if(is_outgoing).alias("n_pairs"),
            _count_rows_where(is_outgoing & (col("src") == col("dst"))).alias(
                "n_loops"
            ),
            *weight_range,
        )
    )
    count_columns = ("n_edges", "n_pairs", "n_loops")
    summary = per_node.agg(
        count("*").alias("n_vertices"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        count_if(col("n_edges") == 0).alias("n_dead_ends"),
        *weight_range,
    )
    return rebind_to_session(checkpoint(summary), edges.sparkSession)


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return the exact edge count and approximate distinct counts of nodes and pairs.

    This takes a single scan, and each task shuffles only three sketches. A theta sketch retains the
    smallest hashes, so row order and duplicates do not affect the estimates.
    """

    def build_sketch(*columns: str) -> Column:
        return theta_sketch_agg(xxhash64(*columns), _SKETCH_LOG_SIZE)

    node_sketch = theta_union(
        build_sketch("src"), build_sketch("dst"), _SKETCH_LOG_SIZE
    )
    return edges.agg(
        count("*").alias("n_edges"),
        theta_sketch_estimate(node_sketch).alias("approx_vertices"),
        theta_sketch_estimate(build_sketch("src", "dst")).alias("approx_pairs"),
    )


def adjacency(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return each node's sorted outgoing ``(dst, weight)`` entries, split into pages of ``page_size``.

    Duplicates are preserved, and nodes without outgoing edges are omitted. Most nodes fit on one page
    and are grouped directly. Edges of the remaining nodes (hubs) are numbered with a range-partitioned
    sort, so no task holds more than one page of a hub's adjacency list.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    degrees = edges.groupBy("src").count()
    hubs, n_hubs = checkpoint_with_count(
        degrees.filter(col("count") > page_size).select("src")
    )
    paged = skew_join(edges, hubs, "src", "left_anti", n_hubs).withColumn(
        "page", lit(1)
    )
    if n_hubs:
        hub_edges = skew_join(edges, hubs, "src", "left_semi", n_hubs)
        numbered = number_rows_per_group(hub_edges, "src", "dst", "weight")
        page = ceil(col("position") / page_size).cast("int")
        paged = paged.unionByName(numbered.withColumn("page", page).drop("position"))
    neighbors = sort_array(collect_list(struct("dst", "weight")))
    return paged.groupBy(col("src").alias("node"), "page").agg(
        neighbors.alias("neighbors")
    )
