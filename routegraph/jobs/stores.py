"""Edge and route tables that are updated incrementally by writing only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from routegraph.operators.changes import (
    CHANGE_SCHEMA,
    CHANGE_ORDER_COLUMNS,
    invalid_changes,
    get_latest_changes,
)
from routegraph.operators.edges import EDGE_KEY, cheapest_edges
from routegraph.operators.repairs import repair_routes
from routegraph.operators.routes import ROUTE_FIELDS
from routegraph.operators.search import shortest_paths
from routegraph.plans.scratch import checkpoint, checkpoint_with_count
from routegraph.sources.batch_table import BatchTable


def open_link_state_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a table of ``get_latest_changes`` rows that keeps the latest change per edge key across batches.

    A drop is kept as a tombstone with a null weight, so a late-arriving older set cannot restore the edge.
    """
    schema = (
        "src string, dst string, weight bigint, changed_at timestamp, change_id bigint"
    )
    return BatchTable(
        spark, path, schema, keys=EDGE_KEY, newest_by=CHANGE_ORDER_COLUMNS
    )


def _require_empty_table(table: BatchTable, path: str) -> None:
    if table.next_batch_id():
        raise FileExistsError(f"{path} already holds a table")


class EdgeStore:
    """An edge table with idempotent, order-independent merges of change batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._links = open_link_state_table(spark, f"{path}/links")
        self._quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            f"{CHANGE_SCHEMA}, reason string",
            keys=["change_id"],
        )

    @classmethod
    def create(cls, edges: DataFrame, path: str) -> EdgeStore:
        """Write each node pair's minimum-weight edge as the base snapshot, which any valid change overrides."""
        store = cls(edges.sparkSession, path)
        _require_empty_table(store._links, path)
        null_change_columns = dict.fromkeys(CHANGE_ORDER_COLUMNS, lit(None))
        store._links.write(0, cheapest_edges(edges).withColumns(null_change_columns))
        return store

    def merge(self, changes: DataFrame) -> None:
        """Apply valid changes and quarantine invalid ones, without reading the stored edges."""
        self._quarantine.write(
            self._quarantine.next_batch_id(), invalid_changes(changes).distinct()
        )
        self._links.write(self._links.next_batch_id(), get_latest_changes(changes))

    def compact(self) -> None:
        """Compact the change batches into the base snapshot so that reads become a plain scan."""
        self._links.compact()

    def edges(self) -> DataFrame:
        """The current ``(src, dst, weight, change_id)``; the last is null for an unchanged pair."""
        return self._links.read().filter(col("weight").isNotNull()).drop("changed_at")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid changes, each with its ``reason``."""
        return self._quarantine.read()


class RouteStore:
    """The route table for one source node, with a row for every node of the current graph."""

    def __init__(self, spark: SparkSession, path: str, source: str) -> None:
        schema = "node string, distance bigint, hops int, path array<string>, deleted boolean"
        self._table = BatchTable(spark, path, schema, keys=["node"])
        self._source = source

    @classmethod
    def create(cls, edges: DataFrame, source: str, path: str) -> RouteStore:
        """Compute and store the shortest routes from ``source``."""
        store = cls(edges.sparkSession, path, source)
        _require_empty_table(store._table, path)
        store._table.write(
            0, shortest_paths(edges, source).withColumn("deleted", lit(False))
        )
        return store

    def routes(self) -> DataFrame:
        """Return the stored routes, excluding deleted rows."""
        return self._table.read().filter(~col("deleted")).drop("deleted")

    def refresh(self, edges: DataFrame) -> DataFrame:
        """Upsert and delete routes to match ``edges``, which must be the full current graph.

        Returns ``(node, old_distance, new_distance)`` for non-source nodes whose distance changed.
        """
        old_routes = checkpoint(self.routes())
        new_routes = repair_routes(old_routes, edges, self._source)
        old, new = col("old"), col("new")
        joined_routes = old_routes.select(
            "node", struct(*ROUTE_FIELDS).alias("old")
        ).join(
            new_routes.select("node", struct(*ROUTE_FIELDS).alias("new")),
            "node",
            "full",
        )
        changed_routes, n_changed = checkpoint_with_count(
            joined_routes.filter(~old.eqNullSafe(new))
        )
        if n_changed:
            upserts = changed_routes.select(
                "node", "new.*", new.isNull().alias("deleted")
            )
            self._table.write(self._table.next_batch_id(), upserts)
        distance_changed = ~old["distance"].eqNullSafe(new["distance"]) & (
            col("node") != self._source
        )
        return changed_routes.filter(distance_changed).select(
            "node",
            old["distance"].alias("old_distance"),
            new["distance"].alias("new_distance"),
        )
