"""Apply a change feed to a graph and compute point-in-time distances.

A change ``(change_id, changed_at, arrived_at, src, dst, op, weight)`` either upserts a pair's single
edge or deletes the pair. Conflicts are resolved by latest ``changed_at``, then highest ``change_id``,
so out-of-order and duplicate changes do not affect the result. Weights must be non-negative.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from routegraph.operators.edges import EDGE_KEY, cheapest_edges, validate_edges
from routegraph.operators.search import distances_by_cost
from routegraph.plans.layout import EdgeLayout

CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp, arrived_at timestamp, "
    "src string, dst string, op string, weight int"
)
SET, DROP = "set", "drop"
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def change_error_reason() -> Column:
    """Return the reason a change is invalid, or null if it is valid."""
    op, weight = col("op"), col("weight")
    return (
        when(col("src").isNull(), "null_src")
        .when(col("dst").isNull(), "null_dst")
        .when(col("changed_at").isNull(), "null_changed_at")
        .when(op.isNull() | ~op.isin(SET, DROP), "unknown_op")
        .when((op == SET) & weight.isNull(), "null_weight")
        .when((op == SET) & (weight < 0), "negative_weight")
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with ``weight`` null if and only if the operation is ``DROP``."""
    weight = when(col("op") == SET, col("weight").cast("long"))
    return changes.filter(change_error_reason().isNull()).withColumn("weight", weight)


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, each with its error ``reason``."""
    return changes.withColumn("reason", change_error_reason()).filter(
        col("reason").isNotNull()
    )


def _change_struct() -> Column:
    return struct(*CHANGE_ORDER_COLUMNS, "weight")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each pair as ``(src, dst, changed_at, change_id, weight)``."""
    latest_changes = (
        valid_changes(changes)
        .groupBy("src", "dst")
        .agg(F.max(_change_struct()).alias("won"))
    )
    return latest_changes.select("src", "dst", "won.*")


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the minimum-weight edge of each pair after applying all ``changes``."""
    latest_changes = get_latest_changes(changes).withColumnRenamed(
        "weight", "new_weight"
    )
    weight = when(col("changed_at").isNull(), col("weight")).otherwise(
        col("new_weight")
    )
    pairs = cheapest_edges(edges).join(latest_changes, EDGE_KEY, "full")
    return pairs.select("src", "dst", weight.alias("weight")).filter(
        col("weight").isNotNull()
    )


def distances_as_of(
    edges: DataFrame, changes: DataFrame, source: str, days: Sequence[date]
) -> DataFrame:
    """Return ``(as_of, node, distance)`` for the other nodes reachable from ``source`` at 00:00 UTC each day.

    Each pair gets one weight column per day, so all days are searched in a single loop.
    """
    days_by_column = {f"day_{index}": day for index, day in enumerate(days)}
    latest_change_aggs, weight_columns = [], []
    for name, day in days_by_column.items():
        is_effective = col("changed_at") < lit(datetime.combine(day, time(), UTC))
        latest_change_aggs.append(
            F.max(when(is_effective, _change_struct())).alias(name)
        )
        weight = when(col(name).isNull(), col("weight")).otherwise(col(name)["weight"])
        weight_columns.append(weight.alias(f"{name}_weight"))
    history = valid_changes(changes).groupBy("src", "dst").agg(*latest_change_aggs)
    pairs = cheapest_edges(validate_edges(edges)).join(history, EDGE_KEY, "full")
    with EdgeLayout(pairs.select("src", "dst", *weight_columns)) as layout:
        wide_distances = distances_by_cost(
            layout, source, {name: col(f"{name}_weight") for name in days_by_column}
        )

    day_structs = [
        struct(lit(day).alias("as_of"), "node", col(name).alias("distance"))
        for name, day in days_by_column.items()
    ]
    destinations = wide_distances.filter(col("node") != source)
    return destinations.select(inline(array(*day_structs))).filter(
        col("distance").isNotNull()
    )
