"""A Parquet table written in numbered batches with exactly-once semantics."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from routegraph.plans.joins import skew_join
from routegraph.sources.tables import list_directory, path_exists

_BATCH, _SNAPSHOT = "batch", "snapshot"
_FOLDER_NAME = re.compile(rf"({_BATCH}|{_SNAPSHOT})_(\d+)_\w+")


class _Folder(NamedTuple):
    batch_id: int
    is_snapshot: bool
    path: str


class BatchTable:
    """A table stored as one subdirectory of Parquet files per batch.

    Each batch writes only its own rows. Every attempt uses a new subdirectory that becomes visible
    once Spark commits it, so a crash exposes no partial data. Replayed batches are skipped.
    Concurrent writers are not supported. Data is never deleted, but subdirectories older than the
    latest snapshot may be expired by a storage retention policy.

    Args:
        schema: the table schema as a DDL string.
        keys: optional upsert key columns, which must be unique within each batch. The table then
            has one row per key.
        newest_by: ordering columns whose highest values identify the current row for a key.
            By default, the row from the latest batch is current.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = ("batch_id",),
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._newest_by = newest_by
        self._stored_schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._columns = self._stored_schema.names[:-1]

    def next_batch_id(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if nothing has been committed."""
        return next((folder.batch_id + 1 for folder in self._committed()), 0)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied. Assumes batches are written in ascending order."""
        return batch_id < self.next_batch_id()

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it has already been applied."""
        if not self.has(batch_id):
            self._commit(_BATCH, batch_id, df.withColumn("batch_id", lit(batch_id)))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table contents with ``df`` unless the batch has already been applied."""
        if not self.has(batch_id):
            self._commit(_SNAPSHOT, batch_id, df.withColumn("batch_id", lit(batch_id)))

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        for folder in self._committed():
            if folder.batch_id == batch_id and not folder.is_snapshot:
                return self._scan([folder.path]).select(*self._columns)
        raise KeyError(f"{self._path} has no batch {batch_id}")

    def read(self) -> DataFrame:
        """Read the current table state. Later batches are not visible in the returned DataFrame."""
        return self._current().select(*self._columns)

    def look_up(self, keys: DataFrame, n_keys: int) -> DataFrame:
        """Return the current rows for ``keys``, a DataFrame with ``n_keys`` rows.

        A small key set filters the scan directly, which minimizes the shuffle.
        """
        matched_df = skew_join(
            self._scan(self._live_folders()), keys, self._keys, "left_semi", n_keys
        )
        return self._newest(matched_df).select(*self._columns)

    def compact(self) -> None:
        """Compact the current rows into a single snapshot that supersedes the existing batches."""
        if len(self._live_folders()) > 1:
            self._commit(_SNAPSHOT, self.next_batch_id() - 1, self._current())

    def _current(self) -> DataFrame:
        paths = self._live_folders()
        df = self._scan(paths)
        return df if not self._keys or len(paths) == 1 else self._newest(df)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self._keys, *self._newest_by)
        ]
        latest_record = F.max(struct(*self._newest_by, *value_cols)).alias("newest")
        return (
            df.groupBy(*self._keys).agg(latest_record).select(*self._keys, "newest.*")
        )

    def _live_folders(self) -> list[str]:
        """Return the paths of the latest snapshot, if any, and all subsequent batches."""
        paths = []
        for folder in self._committed():
            paths.append(folder.path)
            if folder.is_snapshot:
                break
        return paths

    def _committed(self) -> Iterator[_Folder]:
        """Yield the committed subdirectories, newest first."""
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, list_directory(self._spark, self._path))
        )
        folders = (
            _Folder(int(m[2]), m[1] == _SNAPSHOT, f"{self._path}/{m[0]}")
            for m in matches
        )
        for folder in sorted(folders, reverse=True):
            if path_exists(self._spark, f"{folder.path}/_SUCCESS"):
                yield folder

    def _commit(self, commit_type: str, batch_id: int, df: DataFrame) -> None:
        writer = df.to(self._stored_schema).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self._path}/{commit_type}_{batch_id}_{uuid4().hex}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(*paths)
