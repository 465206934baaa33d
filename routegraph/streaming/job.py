"""Shared source, checkpoint and micro-batch handling for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from routegraph.functions.scalars import to_epoch_hour
from routegraph.plans.scratch import checkpoint, discard
from routegraph.plans.sessions import rebind_to_session


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``path``.

    Arbitrarily late data is accepted, so no watermark could evict operator state. State is kept in
    the stored tables instead of on the executors. Spark retries an interrupted batch with the same
    ID, and ``BatchTable`` writes are idempotent per batch ID, which gives exactly-once semantics.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be safe to retry after a failure at any point."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the job's tables. Run this only while the stream is stopped."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume a streaming DataFrame matching this job's ``schema``, resuming from the checkpoint."""
        writer = stream_df.writeStream.foreachBatch(self._process_once)
        writer = writer.option("checkpointLocation", f"{self.path}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_path: str, max_files_per_batch: int = 1000) -> None:
        """Process the Parquet files currently available in ``landing_path``, then stop."""
        reader = self.spark.readStream.schema(self.schema)
        stream_df = reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            landing_path
        )
        self.start(stream_df, availableNow=True).awaitTermination()

    def _process_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Checkpoint the micro-batch before calling ``process`` so the source is read only once."""
        checkpointed_df = checkpoint(rebind_to_session(batch_df, self.spark))
        self.process(checkpointed_df, batch_id)
        discard(checkpointed_df)


def with_epoch_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the UTC epoch ``hour`` of ``timestamp_col``, for use with ``build_hour_range_filter``."""
    return df.withColumn("hour", to_epoch_hour(col(timestamp_col)))


def build_hour_range_filter(df: DataFrame) -> Column:
    """Build a range predicate on ``hour`` that matches every row in ``df``, and thus any duplicates.

    On a table written in arrival order, Parquet statistics let the scan skip unrelated batches. The
    hour is an integer because Spark's default timestamp encoding has no usable statistics.
    """
    min_hour, max_hour = df.agg(F.min("hour"), F.max("hour")).first()
    return col("hour").between(lit(min_hour), lit(max_hour)) | col("hour").isNull()


def deduplicate_batch(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose ``keys`` are not in ``existing_df``.

    Rows with the same key are assumed to be exact duplicates.
    """
    return batch_df.distinct().join(existing_df.select(*keys), list(keys), "left_anti")
