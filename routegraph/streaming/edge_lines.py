"""Streaming jobs for edge-list lines. Redelivered lines are assumed to be exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from routegraph.operators.edges import cheapest_edges, malformed_lines, parse_edge_lines
from routegraph.operators.graph import vertices
from routegraph.operators.repairs import IncrementalGraph
from routegraph.operators.search import shortest_paths
from routegraph.plans.scratch import checkpoint, checkpoint_with_count, discard
from routegraph.sources.batch_table import BatchTable
from routegraph.streaming.job import (
    StreamJob,
    deduplicate_batch,
    with_epoch_hour,
    build_hour_range_filter,
)

LINE_SCHEMA = "file_name string, line_no bigint, written_at timestamp, line string"
_DISTANCE_SCHEMA = "node string, distance bigint"
_LINE_KEY = ["file_name", "line_no"]


class EdgeIngestJob(StreamJob):
    """Ingest each line exactly once into either the ``edges`` or the ``quarantine`` table."""

    schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        base_ddl = "file_name string, line_no bigint, hour bigint"
        self.edges = BatchTable(
            spark, f"{path}/edges", f"{base_ddl}, src string, dst string, weight bigint"
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", f"{base_ddl}, line string, reason string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = with_epoch_hour(batch_df, "written_at")
        hour_filter = build_hour_range_filter(lines_df)
        parsed_df = parse_edge_lines(lines_df, keep=[*_LINE_KEY, "hour"])
        for table, df in (
            (self.edges, parsed_df),
            (self.quarantine, malformed_lines(lines_df)),
        ):
            table.write(
                batch_id,
                deduplicate_batch(df, table.read().filter(hour_filter), _LINE_KEY),
            )

    def compact(self) -> None:
        self.edges.compact()
        self.quarantine.compact()


class IncrementalDistancesJob(StreamJob):
    """Incrementally update distances from ``source`` as edges arrive, skipping malformed lines.

    Each batch looks up its edge endpoints, searches from the edges that improve a distance, and
    upserts only new nodes and decreased distances. The edge layout is built on the first batch after
    startup and rebuilt whenever the graph has grown by 50%. The stream fails if a negative cycle is
    reachable from the source.
    """

    schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, path: str, source: str) -> None:
        super().__init__(spark, path)
        self._source = source
        self._edges = BatchTable(
            spark, f"{path}/edges", "src string, dst string, weight bigint"
        )
        self._distances = BatchTable(
            spark, f"{path}/distances", _DISTANCE_SCHEMA, keys=["node"]
        )
        self._first_distances = BatchTable(
            spark, f"{path}/first_distances", _DISTANCE_SCHEMA
        )
        self._graph: IncrementalGraph | None = None
        self._graph_version = 0

    def begin_with(self, edges_df: DataFrame) -> None:
        """Store the initial graph and its distances. Call this before the stream first starts."""
        self._edges.write(0, cheapest_edges(edges_df))
        if not self._first_distances.has(0):
            self._first_distances.write(
                0, shortest_paths(self._edges.batch(0), self._source)
            )
        self._distances.write(0, self.first_distances())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add(parse_edge_lines(batch_df), version=batch_id + 1)

    def compact(self) -> None:
        self._edges.compact()
        self._distances.compact()

    def distances(self) -> DataFrame:
        """Return ``(node, distance)`` for every node seen so far, with a null distance if unreachable."""
        return self._distances.read()

    def first_distances(self) -> DataFrame:
        """Return the initial distances computed from the edges passed to ``begin_with``."""
        return self._first_distances.read()

    def _graph_at(self, version: int) -> IncrementalGraph:
        """Return the cached graph, rebuilding it from the stored tables if needed, e.g. after a failure."""
        if (
            self._graph is None
            or self._graph_version != version
            or self._graph.is_outgrown
        ):
            stale_graph, self._graph = self._graph, IncrementalGraph.of(
                self._edges.read(), self.distances()
            )
            self._graph_version = version
            if stale_graph is not None:
                stale_graph.discard_changes()
                stale_graph.base.discard()
        return self._graph

    def _add(self, edges_df: DataFrame, version: int) -> None:
        if self._distances.has(version):
            return
        previous_graph = self._graph_at(version - 1)
        self._edges.write(version, cheapest_edges(edges_df))
        new_edges_df = self._edges.batch(version)
        endpoints_df, n_endpoints = checkpoint_with_count(vertices(new_edges_df))
        existing_df = checkpoint(self._distances.look_up(endpoints_df, n_endpoints))
        initial_distance = when(col("node") == self._source, 0).cast("long")
        new_nodes_df = deduplicate_batch(
            endpoints_df, existing_df, ["node"]
        ).withColumn("distance", initial_distance)
        updated_graph = previous_graph.grown(
            new_edges_df, existing_df.unionByName(new_nodes_df)
        )
        updates_by_node = new_nodes_df.unionByName(updated_graph.lowered()).groupBy(
            "node"
        )
        self._distances.write(
            version, updates_by_node.agg(F.min("distance").alias("distance"))
        )
        self._graph, self._graph_version = updated_graph, version
        previous_graph.discard_changes()
        discard(endpoints_df)
        discard(existing_df)
