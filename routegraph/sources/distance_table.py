"""A persisted multi-source distance table whose rows can be replaced per start node."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from routegraph.operators.multi_start import distinct_starts, multi_start_distances
from routegraph.plans.joins import skew_join
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.scratch import checkpoint_with_count
from routegraph.sources.batch_table import BatchTable


def _sort_by_start_node(df: DataFrame) -> DataFrame:
    """Sort each partition by start node to enable data skipping with Parquet statistics."""
    return df.sortWithinPartitions("start_node")


class DistanceTable:
    """A table of ``(start_node, node, distance)`` rows from the latest search for each start node.

    Each search also writes one marker row with a null ``node`` per start node. The marker records
    the search and acts as a tombstone for the old rows if the start node is no longer in the graph.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "start_node string, node string, distance bigint, search bigint"
        self._table = BatchTable(spark, path, schema)

    def recompute(self, edges: DataFrame | EdgeLayout, starts_df: DataFrame) -> None:
        """Recompute distances from each ``node`` in ``starts_df``, leaving other start nodes unchanged."""
        search_id = self._table.next_batch_id()
        markers_df = distinct_starts(starts_df).withColumnRenamed("node", "start_node")
        batch_df = multi_start_distances(edges, starts_df).unionByName(
            markers_df, allowMissingColumns=True
        )
        self._table.write(
            search_id,
            _sort_by_start_node(batch_df.withColumn("search", lit(search_id))),
        )

    def read(self, start_nodes: Sequence[str] | None = None) -> DataFrame:
        """Read the current distances. If ``start_nodes`` is given, skip the data for other start nodes."""
        latest_df, n_starts = checkpoint_with_count(self._latest_searches())
        distances_df = self._table.read().filter(col("node").isNotNull())
        if start_nodes is not None:
            distances_df = distances_df.filter(
                col("start_node").isin(list(start_nodes))
            )
        current_df = skew_join(
            distances_df, latest_df, ["start_node", "search"], "left_semi", n_starts
        )
        return current_df.select("start_node", "node", "distance")

    def searched_starts(self) -> DataFrame:
        """Return every ``node`` that has been used as a start node, even if it is not in the graph."""
        return self._latest_searches().select(col("start_node").alias("node"))

    def compact(self) -> None:
        """Rewrite the table without the rows of superseded searches."""
        latest_df = self._latest_searches()
        current_df = skew_join(
            self._table.read(), latest_df, ["start_node", "search"], "left_semi"
        )
        self._table.replace(
            self._table.next_batch_id(), _sort_by_start_node(current_df)
        )

    def _latest_searches(self) -> DataFrame:
        markers_df = self._table.read().filter(col("node").isNull())
        return markers_df.groupBy("start_node").agg(F.max("search").alias("search"))
