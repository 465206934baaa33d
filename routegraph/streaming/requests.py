"""Streaming job that computes the cost of route requests, deduplicating redelivered requests."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    when,
)

from routegraph.functions.scalars import to_utc_date
from routegraph.operators.edges import EDGE_KEY, cheapest_edges, validate_edges
from routegraph.operators.multi_start import fit_one_batch, searches_for
from routegraph.operators.targeted import requested_routes, search_towards
from routegraph.plans.joins import MAX_BROADCAST_ROWS, bloom_prefilter, skew_join
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.scratch import checkpoint_with_metrics
from routegraph.sources.batch_table import BatchTable
from routegraph.sources.distance_table import DistanceTable
from routegraph.streaming.job import (
    StreamJob,
    deduplicate_batch,
    with_epoch_hour,
    build_hour_range_filter,
)

MAX_STORED_ORIGINS = 32

_TOTAL_KEY = ["request_date", "src"]
_TOTALS = ("n_requests", "n_routed", "total_distance")


class DailyRequestCostsJob(StreamJob):
    """Maintain daily totals per origin over a static graph, dropping requests with a null timestamp or origin.

    Distances from the first ``max_stored_origins`` origins (ranked by request count within a batch) are
    computed once and stored, so later requests only need a lookup. Other origins are searched in every
    batch, stopping once the requested destinations are resolved. All searches share one edge layout,
    which is built on first use.
    """

    schema = "request_id bigint, requested_at timestamp, src string, dst string"

    def __init__(
        self, edges: DataFrame, path: str, max_stored_origins: int = MAX_STORED_ORIGINS
    ) -> None:
        super().__init__(edges.sparkSession, path)
        self._edges = edges
        self._max_stored_origins = max_stored_origins
        self._distances = DistanceTable(self.spark, f"{path}/distances")
        priced_schema = f"{self.schema}, hour bigint, distance bigint"
        self._priced = BatchTable(self.spark, f"{path}/priced", priced_schema)
        self._totals = BatchTable(
            self.spark,
            f"{path}/totals",
            "request_date date, src string, n_requests bigint, n_routed bigint, total_distance bigint",
            keys=_TOTAL_KEY,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = with_epoch_hour(
            batch.dropna(subset=["requested_at", "src"]), "requested_at"
        )
        if not self._priced.has(batch_id):
            existing = self._priced.read().filter(build_hour_range_filter(requests))
            stored_origins = self._store_new_origins(requests)
            self._priced.write(
                batch_id,
                self._with_distances(
                    deduplicate_batch(requests, existing, ["request_id"]),
                    stored_origins,
                ),
            )
        self._totals.write(batch_id, self._raised_totals(self._priced.batch(batch_id)))

    def compact(self) -> None:
        for table in (self._distances, self._priced, self._totals):
            table.compact()

    def totals(self) -> DataFrame:
        """Return ``(request_date, src, n_requests, n_routed, total_distance)`` per UTC date and origin."""
        return self._totals.read()

    @cached_property
    def _layout(self) -> EdgeLayout:
        min_weight_edges = cheapest_edges(validate_edges(self._edges))
        return EdgeLayout(
            min_weight_edges,
            searches=searches_for(self._max_stored_origins),
            reusable=True,
        )

    def _store_new_origins(self, requests: DataFrame) -> list[str]:
        """Store distances from new origins, up to ``max_stored_origins`` in total, and return all stored origins."""
        stored_origins = [
            row.node for row in self._distances.searched_starts().collect()
        ]
        candidate_counts = (
            requests.filter(~col("src").isin(stored_origins))
            .groupBy(col("src").alias("node"))
            .count()
        )
        free_slots = max(self._max_stored_origins - len(stored_origins), 0)
        new_origins = (
            candidate_counts.orderBy(desc("count"), "node")
            .limit(free_slots)
            .select("node")
            .toArrow()
        )
        if len(new_origins):
            origins = self.spark.createDataFrame(new_origins)
            self._distances.recompute(
                self._edges if fit_one_batch(origins) else self._layout, origins
            )
        return stored_origins + new_origins["node"].to_pylist()

    def _with_distances(
        self, requests: DataFrame, stored_origins: list[str]
    ) -> DataFrame:
        """Add a ``distance`` column, prefiltering the distance table by the requests' join keys to minimize shuffle."""
        is_stored = col("src").isin(stored_origins)
        requests, metrics = checkpoint_with_metrics(
            requests,
            count("*").alias("all"),
            count_if(~is_stored).alias("others"),
            collect_set(when(is_stored, col("src"))).alias("origins"),
        )
        distances = self._distances.read(metrics["origins"]).toDF(*EDGE_KEY, "distance")
        if metrics["all"] > MAX_BROADCAST_ROWS:
            distances = bloom_prefilter(distances, requests, EDGE_KEY)
        requested_distances = skew_join(
            distances,
            requests.select(*EDGE_KEY).distinct(),
            EDGE_KEY,
            "left_semi",
            metrics["all"],
        )
        if metrics["others"]:
            computed_routes = requested_routes(
                search_towards(self._layout, requests.filter(~is_stored))
            )
            requested_distances = requested_distances.union(
                computed_routes.select("start_node", "node", "distance")
            )
        return skew_join(
            requests, requested_distances, EDGE_KEY, "left", metrics["all"]
        )

    def _raised_totals(self, priced: DataFrame) -> DataFrame:
        """Return the updated running totals for each date and origin in ``priced``."""
        batch_totals = priced.groupBy(
            to_utc_date(col("requested_at")).alias("request_date"), "src"
        ).agg(
            count("*").alias("n_requests"),
            count("distance").alias("n_routed"),
            coalesce(F.sum("distance"), lit(0)).alias("total_distance"),
        )
        previous_totals = self.totals().join(batch_totals, _TOTAL_KEY, "left_semi")
        sums = (F.sum(name).alias(name) for name in _TOTALS)
        return batch_totals.unionByName(previous_totals).groupBy(*_TOTAL_KEY).agg(*sums)
