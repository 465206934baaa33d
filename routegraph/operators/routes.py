"""Individual search steps, for callers that run their own iteration loop over stored route tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, concat, struct, when

from routegraph.functions.routes import empty_path, make_initial_route
from routegraph.functions.scalars import checked_add
from routegraph.operators.graph import vertices
from routegraph.plans.joins import skew_join

ROUTE_FIELDS = ("distance", "hops", "path")


def as_routes(df: DataFrame, path: str = "path") -> DataFrame:
    """Convert ``node``, ``distance`` and a path column to a route table, without validating the routes.

    Rows with a null node are dropped. For reached nodes, a null path is treated as empty.
    """
    stops = when(col("distance").isNotNull(), coalesce(col(path), empty_path()))
    return df.filter(col("node").isNotNull()).select(
        "node", "distance", (array_size(stops) - 1).alias("hops"), stops.alias("path")
    )


def seed_routes(edges: DataFrame, source: str) -> DataFrame:
    """Return the initial route table, with ``source`` at distance 0 and all other nodes unreached."""
    node = col("node")
    seeded = vertices(edges).withColumn(
        "route", when(node == source, make_initial_route(node))
    )
    return seeded.select("node", "route.*")


def extend_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each route along every outgoing edge of its node, recording that node as ``via``.

    An unreached route yields unreached candidates. Extra columns of ``routes`` are passed through.
    """
    extra_cols = [
        name for name in routes.columns if name not in ("node", "via", *ROUTE_FIELDS)
    ]
    outgoing = skew_join(
        edges.select("src", "dst", "weight"),
        routes.withColumnRenamed("node", "src"),
        "src",
    )
    return outgoing.select(
        col("dst").alias("node"),
        col("src").alias("via"),
        checked_add(col("distance"), col("weight")).alias("distance"),
        (col("hops") + 1).alias("hops"),
        concat("path", array("dst")).alias("path"),
        *extra_cols,
    )


def pool_routes(routes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union the current routes with the new candidates, without deduplicating."""
    return candidates.unionByName(routes, allowMissingColumns=True)


def best_routes(candidates: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep each node's best route, ranked by distance, then hop count, then lexicographic path order.

    Extra columns come from the selected row, and all are null if no candidate reached the node.
    ``aggregates`` are computed over all of the node's candidates. Rows are partially aggregated
    before the shuffle, so a node with many candidates does not cause skew.
    """
    extra_cols = [
        name for name in candidates.columns if name not in ("node", *ROUTE_FIELDS)
    ]
    route = when(col("distance").isNotNull(), struct(*ROUTE_FIELDS, *extra_cols))
    best = candidates.groupBy("node").agg(F.min(route).alias("best"), *aggregates)
    return best.select("node", "best.*", *best.columns[2:])


def relax(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one relaxation step; ``k`` calls give the best routes of at most ``k`` edges.

    Only a node's best route can yield an optimal candidate, so only that route is extended. The node's
    maximum distance is still added to each edge, because an overflow on any route must fail the job.
    """
    current = best_routes(
        routes.select("node", *ROUTE_FIELDS), F.max("distance").alias("dearest")
    )
    candidates = extend_routes(current.withColumn("cheapest", col("distance")), edges)
    max_distance = checked_add(col("dearest"), col("distance") - col("cheapest"))
    overflow_checked = candidates.filter(
        col("distance").isNull() | (max_distance >= col("distance"))
    )
    return best_routes(
        pool_routes(current, overflow_checked).select("node", *ROUTE_FIELDS)
    )
