"""Compute lower and upper bounds on node-to-node distances using landmark distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, expr, greatest, lit

from routegraph.operators.edges import EDGE_KEY
from routegraph.operators.graph import vertices
from routegraph.operators.multi_start import side_by_side
from routegraph.operators.walks import with_ends
from routegraph.plans.joins import join_endpoints, skew_join
from routegraph.plans.scratch import checkpoint


def landmark_bounds(pairs: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Add a ``lower_bound`` and an ``upper_bound`` on the distance from ``src`` to ``dst``.

    ``landmarks`` is the output of ``two_way_distances``. The upper bound is the shortest distance
    via a landmark, or null if there is none. The lower bound follows from the triangle inequality.
    """
    pivoted, slots = side_by_side(landmarks, ["out_distance", "back_distance"])
    endpoints = join_endpoints(
        pairs.select(*EDGE_KEY).distinct(), pivoted, by=["batch"]
    )
    forward_bounds = (
        expr(f"dst_out_distance_{slot} - src_out_distance_{slot}") for slot in slots
    )
    backward_bounds = (
        expr(f"src_back_distance_{slot} - dst_back_distance_{slot}") for slot in slots
    )
    upper_bounds = (
        expr(f"src_back_distance_{slot} + dst_out_distance_{slot}") for slot in slots
    )
    bounds = endpoints.groupBy(*EDGE_KEY).agg(
        F.max(greatest(*forward_bounds, *backward_bounds)).alias("lower_bound"),
        F.min(array_min(array(*upper_bounds))).alias("upper_bound"),
    )
    pairs_with_bounds = skew_join(pairs, bounds, EDGE_KEY, "left")
    return pairs_with_bounds.withColumn("lower_bound", greatest("lower_bound", lit(0)))


def trip_bounds(trips: DataFrame, edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Compute ``landmark_bounds`` between each trip's endpoints, where both are in the graph."""
    endpoints = join_endpoints(
        with_ends(trips.select("trip_id", "stops")).distinct(), vertices(edges)
    )
    return landmark_bounds(checkpoint(endpoints), landmarks).select(
        "trip_id", "lower_bound", "upper_bound"
    )
