"""Backfill a streaming job by replaying an archived table in its original arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, struct, unix_micros

from routegraph.plans.ordering import number_rows
from routegraph.streaming.job import StreamJob


def split_by_time(df: DataFrame, timestamp_col: str, n_buckets: int) -> list[DataFrame]:
    """Split ``df`` into equal-width time buckets. Rows with a null timestamp go in the first bucket."""
    micros = unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return [df]
    bucket_width = (max_micros - min_micros) // n_buckets + 1
    bucket = coalesce(
        call_function("div", micros - min_micros, lit(bucket_width)), lit(0)
    )
    return [df.filter(bucket == i) for i in range(n_buckets)]


def replay(job: StreamJob, archive_df: DataFrame, n_chunks: int) -> None:
    """Replay a Parquet table in evenly sized chunks, ordered by file path and row index.

    This preserves the original arrival order of late and duplicate rows. The job restarts from its
    checkpoint for each chunk.
    """
    sort_key = struct("_metadata.file_path", "_metadata.row_index")
    numbered_df = number_rows(
        archive_df.select(sort_key.alias("place"), struct("*").alias("row")), "place"
    )
    n_rows = archive_df.count()
    landing_path = f"{job.path}/landing"
    for i in range(n_chunks):
        first_position = n_rows * i // n_chunks + 1
        last_position = n_rows * (i + 1) // n_chunks
        chunk_df = numbered_df.filter(
            col("position").between(first_position, last_position)
        ).select("row.*")
        chunk_df.write.mode("append").parquet(landing_path)
        job.catch_up(landing_path)
