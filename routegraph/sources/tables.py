"""Parquet table and file system helpers. Writers overwrite existing output only when requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.plans.scratch import hadoop_path


def save_mode(overwrite: bool) -> str:
    """Return the Spark save mode for a writer's ``overwrite`` argument."""
    return "overwrite" if overwrite else "errorifexists"


def raise_if_exists(spark: SparkSession, *paths: str, overwrite: bool = False) -> None:
    """Fail fast with ``FileExistsError`` if an output path exists and ``overwrite`` is not set."""
    for path in paths:
        if not overwrite and path_exists(spark, path):
            raise FileExistsError(
                f"{path} already exists; pass overwrite=True to replace it"
            )


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def materialize_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back."""
    raise_if_exists(df.sparkSession, path, overwrite=overwrite)
    df.write.mode(save_mode(overwrite)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
