"""Streaming jobs for the change feed.

Invalid changes are ignored. Redelivered changes are assumed to be exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    timestamp_seconds,
    unix_micros,
)

from routegraph.functions.scalars import SECONDS_PER_HOUR
from routegraph.jobs.stores import open_link_state_table
from routegraph.operators.changes import (
    CHANGE_SCHEMA,
    SET,
    valid_changes,
    get_latest_changes,
)
from routegraph.plans.joins import skew_join
from routegraph.sources.batch_table import BatchTable
from routegraph.streaming.job import (
    StreamJob,
    deduplicate_batch,
    with_epoch_hour,
    build_hour_range_filter,
)

_MICROS_PER_SECOND = 1_000_000


class LatestEdgeStateJob(StreamJob):
    """Maintain the latest state of every edge in the change feed."""

    schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._links = open_link_state_table(spark, f"{path}/links")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._links.write(batch_id, get_latest_changes(batch_df))

    def compact(self) -> None:
        self._links.compact()

    def links(self) -> DataFrame:
        """Return ``(src, dst, is_open, weight, change_id, changed_at)`` from each edge's latest change."""
        is_open = col("weight").isNotNull().alias("is_open")
        return self._links.read().select(
            "src", "dst", is_open, "weight", "change_id", "changed_at"
        )


class HourlyChangeCountsJob(StreamJob):
    """Count changes per UTC hour of event time.

    Distinct pair counts are not additive across batches, so the job stores the individual changes
    and recomputes only the hours affected by each batch.
    """

    schema = CHANGE_SCHEMA

    def __init__(
        self, spark: SparkSession, path: str, late_after_s: int = SECONDS_PER_HOUR
    ) -> None:
        super().__init__(spark, path)
        self._late_after_s = late_after_s
        self._changes = BatchTable(
            spark,
            f"{path}/changes",
            "change_id bigint, hour bigint, src string, dst string, is_set boolean, is_late boolean",
        )
        self._hours = BatchTable(
            spark,
            f"{path}/hours",
            "hour_start timestamp, n_sets bigint, n_drops bigint, n_pairs bigint, n_late bigint",
            keys=["hour_start"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = unix_micros("arrived_at") - unix_micros("changed_at")
        changes_df = with_epoch_hour(valid_changes(batch_df), "changed_at").select(
            "change_id",
            "hour",
            "src",
            "dst",
            (col("op") == SET).alias("is_set"),
            (delay_micros > self._late_after_s * _MICROS_PER_SECOND).alias("is_late"),
        )
        hour_filter = build_hour_range_filter(changes_df)
        existing_df = self._changes.read().filter(hour_filter)
        self._changes.write(
            batch_id, deduplicate_batch(changes_df, existing_df, ["change_id"])
        )

        batch_hours_df = changes_df.select("hour").distinct()
        affected_df = skew_join(
            self._changes.read().filter(hour_filter),
            batch_hours_df,
            "hour",
            "left_semi",
        )
        hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
        counts_df = affected_df.groupBy(hour_start.alias("hour_start")).agg(
            count_if("is_set").alias("n_sets"),
            count_if(~col("is_set")).alias("n_drops"),
            count_distinct("src", "dst").alias("n_pairs"),
            count_if("is_late").alias("n_late"),
        )
        self._hours.write(batch_id, counts_df)

    def compact(self) -> None:
        self._changes.compact()
        self._hours.compact()

    def hours(self) -> DataFrame:
        """Return ``(hour_start, n_sets, n_drops, n_pairs, n_late)`` for each hour with a change."""
        return self._hours.read()
