"""Compute a minimum spanning forest with Boruvka's algorithm.

Each node starts as its own component. In every round, each component selects its minimum-weight link to
another, and the linked components are merged, which at least halves their number. Link selection and the
deduplication of parallel links are both aggregations, so a hub's links are reduced before the shuffle.

Links are sorted and assigned ids once. After that a link is represented by its id, and a merged component takes
the id of its minimum link. Rounds therefore never shuffle weights, and only the first shuffles node ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from routegraph.operators.edges import (
    EDGE_KEY,
    cheapest_edges,
    validate_edges,
    undirected_edges,
    drop_self_loops,
)
from routegraph.plans.joins import join_endpoints, skew_join, union_all
from routegraph.plans.scratch import discard, spill


def _min_links_between_components(links: DataFrame) -> DataFrame:
    """Spill and return the minimum ``link`` between each pair of distinct components ``src`` and ``dst``."""
    by_pair = drop_self_loops(links).groupBy(
        least(*EDGE_KEY).alias("src"), greatest(*EDGE_KEY).alias("dst")
    )
    return spill(by_pair.agg(F.min("link").alias("link")))


def _select_min_links(links: DataFrame) -> DataFrame:
    """Spill and return ``(node, link, parent, is_root)``: each component's minimum link and its other endpoint.

    Each resulting tree has one link that was selected by both endpoints. The smaller endpoint is the root.
    """
    min_links = (
        undirected_edges(links)
        .groupBy("src")
        .agg(F.min(struct("link", "dst")).alias("best"))
    )
    parents = min_links.select("src", "best.*").toDF("node", "link", "parent")
    with_grandparent = skew_join(
        parents,
        parents.select("node", "parent").toDF("parent", "grandparent"),
        "parent",
    )
    is_root = (col("grandparent") == col("node")) & (col("node") < col("parent"))
    return spill(with_grandparent.select(*parents.columns, is_root.alias("is_root")))


def _find_roots(min_links: DataFrame) -> DataFrame:
    """Spill and return each node's ``root`` and the ``link`` selected by that root.

    Pointer jumping doubles the distance covered in each iteration, so long chains converge quickly.
    """
    ancestor = when(col("is_root"), col("node")).otherwise(col("parent"))
    root_link = when(col("is_root"), col("link")).alias("link")
    pointers = min_links.select("node", ancestor.alias("root"), root_link)
    previous_spill = None
    while True:
        jumped = skew_join(
            pointers.select("node", "root"),
            pointers.toDF("root", "further", "link"),
            "root",
        )
        pointers = spill(jumped.select("node", col("further").alias("root"), "link"))
        if previous_spill is not None:
            discard(previous_spill)
        if pointers.filter("link is null").isEmpty():
            return pointers
        previous_spill = pointers


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the links of a minimum spanning forest as ``(node_a, node_b, weight)``.

    A link is an unordered pair of distinct nodes, smaller id first, with its minimum weight in either direction.
    Weights may be negative. Ties are broken by a hash of the endpoints, so the result is deterministic.
    """
    pairs = drop_self_loops(validate_edges(edges, signed=True)).select(
        least(*EDGE_KEY), greatest(*EDGE_KEY), "weight"
    )
    ordered = cheapest_edges(pairs.toDF(*EDGE_KEY, "weight")).orderBy(
        "weight", xxhash64(*EDGE_KEY), *EDGE_KEY
    )
    indexed_links = spill(ordered.withColumn("link", monotonically_increasing_id()))
    links = indexed_links
    selected_links = [indexed_links.select("link").limit(0)]
    while not links.isEmpty():
        min_links = _select_min_links(links)
        selected_links.append(min_links.filter("not is_root").select("link"))
        previous_links = links
        roots = _find_roots(min_links)
        contracted = join_endpoints(links, roots.select("node", "link")).select(
            "src_link", "dst_link", "link"
        )
        links = _min_links_between_components(contracted.toDF(*EDGE_KEY, "link"))
        if previous_links is not indexed_links:
            discard(previous_links)
        discard(roots)
    if links is not indexed_links:
        discard(links)
    forest = indexed_links.join(union_all(selected_links), "link", "left_semi")
    return forest.select(*EDGE_KEY, "weight").toDF("node_a", "node_b", "weight")
