"""Network analytics based on shortest paths. Weights must be non-negative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from routegraph.functions.label_rules import PathSumRule
from routegraph.functions.routes import get_penultimate_node
from routegraph.functions.scalars import require
from routegraph.operators.edges import (
    cheapest_edges,
    validate_edges,
    reverse_edges,
    drop_self_loops,
)
from routegraph.operators.graph import vertices
from routegraph.operators.multi_start import (
    CheapestArrivals,
    fit_one_batch,
    multi_start_distances,
)
from routegraph.operators.search import (
    distances_from,
    build_edge_layout,
    with_unreached,
)
from routegraph.plans.blocks import BlockGraph
from routegraph.plans.joins import join_endpoints
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.loops import sum_over_paths
from routegraph.plans.ordering import running_total
from routegraph.plans.scratch import discard, checkpoint_with_metrics, spill

UNREACHABLE_BAND = -1
_POSITIVE_WEIGHTS_ERROR = "Counting routes needs weights above 0"


def _compute_slack(
    edges: DataFrame, distances: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``src_distance + weight - dst_distance`` for each edge leaving a reachable node."""
    with_distances = join_endpoints(drop_self_loops(edges), distances, by=by)
    slack = col("src_distance") + col("weight") - col("dst_distance")
    return with_distances.select(*by, "src", "dst", "weight", slack.alias("slack"))


def _get_tight_edges(
    edges: DataFrame, distances: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges that lie on shortest paths. With positive weights they form a DAG."""
    positive_check = require(col("weight") > 0, _POSITIVE_WEIGHTS_ERROR)
    slack = _compute_slack(edges.filter(positive_check), distances, by)
    return slack.filter(col("slack") == 0).select(*by, "src", "dst")


def edge_slack(edges: DataFrame, source: str) -> DataFrame:
    """``(src, dst, weight, slack)``: how much cheaper a pair must get to lie on a cheapest route.

    Loops and pairs that ``source`` does not reach are left out.
    """
    with build_edge_layout(edges) as layout:
        return _compute_slack(layout.edges, distances_from(layout, source))


def distance_bands(edges: DataFrame, source: str, width: int) -> DataFrame:
    """Return ``(band, n_nodes, covered_share)``: a histogram of distances from ``source`` to the other nodes.

    ``band`` is the bucket's lower bound. ``covered_share`` is the cumulative fraction of all other
    nodes in this band or a lower one; it is null for ``UNREACHABLE_BAND``.
    """
    with build_edge_layout(edges) as layout:
        nodes = with_unreached(layout, distances_from(layout, source))
    band = col("distance") - col("distance") % width
    counts = nodes.filter(col("node") != source).groupBy(band.alias("band")).count()
    bands, metrics = checkpoint_with_metrics(counts, F.sum("count").alias("n_nodes"))
    covered_share = col("running_total") / lit(metrics["n_nodes"]).cast("long")
    return running_total(bands, "count", asc_nulls_last("band")).select(
        coalesce("band", lit(UNREACHABLE_BAND)).alias("band"),
        col("count").alias("n_nodes"),
        when(col("band").isNotNull(), covered_share).alias("covered_share"),
    )


def tree_loads(routes: DataFrame) -> DataFrame:
    """Return ``(node, parent, n_children, n_served)`` for the shortest-path tree formed by ``routes``.

    ``n_served`` counts the routes that pass through or end at the node. Every route contributes a row
    per node, but partial aggregation before the shuffle prevents skew on the root.
    """
    path_nodes = routes.select("hops", posexplode("path").alias("at", "node"))
    remaining_hops = col("hops") - col("at")
    counts = path_nodes.groupBy("node").agg(
        count_if(remaining_hops == 1).alias("n_children"), count("*").alias("n_served")
    )
    return routes.select(
        "node", get_penultimate_node(col("path")).alias("parent")
    ).join(counts, "node")


def route_counts(edges: DataFrame, source: str) -> DataFrame:
    """Count the shortest paths to each node, returning ``(node, distance, n_routes, n_predecessors)``.

    Weights must be positive, or the count may be infinite. ``n_routes`` is a double because counts
    can grow exponentially with path length.
    """
    with build_edge_layout(edges) as layout:
        distances = distances_from(layout, source)
    seed = distances.filter(col("node") == source).select(
        "node", lit(1.0).alias("amount")
    )
    with EdgeLayout(_get_tight_edges(layout.edges, distances)) as dag:
        counts = sum_over_paths(dag, seed).withColumnRenamed("amount", "n_routes")
    predecessor_counts = dag.edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("n_predecessors")
    )
    with_counts = distances.join(counts, "node").join(
        predecessor_counts, "node", "left"
    )
    return with_counts.fillna(0, ["n_predecessors"])


def _betweenness_by_blocks(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Run both passes of ``betweenness`` on a ``BlockGraph``, with one column per start node."""
    positive_check = require(
        (col("weight") != 0) | (col("src") == col("dst")), _POSITIVE_WEIGHTS_ERROR
    )
    arrivals = CheapestArrivals(validate_edges(edges).filter(positive_check), starts)
    slots = arrivals.slots
    links = arrivals.links().drop("weight")
    with BlockGraph(links, len(slots)) as forward:
        roots = arrivals.seats.selectExpr(
            "node", *(f"double(slot = {slot}) as root_{slot}" for slot in slots)
        )
        forward.settle(PathSumRule(len(slots)), roots)
        counts = forward.labels([f"n_routes_{slot}" for slot in slots], "double")
    with BlockGraph(reverse_edges(links), len(slots)) as backward:
        shares = counts.selectExpr(
            "node",
            *(f"try_divide(1, n_routes_{slot}) as share_{slot}" for slot in slots),
        )
        backward.settle(PathSumRule(len(slots), with_empty_path=False), shares)
        backward_sums = backward.labels([f"amount_{slot}" for slot in slots], "double")
    score_sql = " + ".join(
        f"if(slot <=> {slot}, 0, n_routes_{slot} * amount_{slot})" for slot in slots
    )
    nodes = counts.join(backward_sums, "node").join(
        broadcast(arrivals.seats), "node", "left"
    )
    scores = spill(
        nodes.selectExpr("node", f"{score_sql} as betweenness"), free_shuffles=True
    )
    arrivals.discard()
    discard(counts)
    discard(backward_sums)
    return scores


def _betweenness_by_joins(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Run both passes of ``betweenness`` using joins, with one row per ``(start_node, node)``."""
    by, keys = ["start_node"], ["start_node", "node"]
    distances = multi_start_distances(edges, starts)
    roots = distances.filter(col("node") == col("start_node"))
    with EdgeLayout(_get_tight_edges(cheapest_edges(edges), distances, by), by) as dag:
        counts = sum_over_paths(dag, roots.select(*keys, lit(1.0).alias("amount")), by)
    counts = counts.withColumnRenamed("amount", "n_routes")

    with EdgeLayout(reverse_edges(dag.edges), by) as backward:
        first_step = backward.leaving(counts).select(
            *by, col("dst").alias("node"), (1 / col("n_routes")).alias("amount")
        )
        backward_sums = sum_over_paths(backward, first_step, by)
    interior_nodes = counts.join(backward_sums, keys).filter(
        col("node") != col("start_node")
    )
    return interior_nodes.groupBy("node").agg(
        F.sum(col("n_routes") * col("amount")).alias("betweenness")
    )


def betweenness(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute ``betweenness`` centrality over the shortest paths from ``starts``. Weights must be positive.

    As in Brandes' algorithm, a forward pass counts the shortest paths to every node. A backward pass
    propagates ``1 / n_routes`` from each destination along all of its paths. A node's accumulated sum,
    multiplied by its own path count, is its share of the paths to all downstream destinations.
    """
    compute_scores = (
        _betweenness_by_blocks if fit_one_batch(starts) else _betweenness_by_joins
    )
    return (
        vertices(edges)
        .join(compute_scores(edges, starts), "node", "left")
        .fillna(0.0, ["betweenness"])
    )
