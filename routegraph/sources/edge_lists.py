"""Readers and writers for edge-list text files. Input paths may be files, directories or globs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from routegraph.operators.edges import parse_edges
from routegraph.plans.joins import skew_join
from routegraph.plans.ordering import running_total
from routegraph.plans.scratch import checkpoint, checkpoint_with_count
from routegraph.sources.tables import raise_if_exists, save_mode

_BLOCK_KEY = ["file_name", "block"]


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read edges with strict parsing. A malformed line fails the first job that evaluates them."""
    return parse_edges(spark.read.text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and the start offset of its file ``block``."""
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(position, file_name, line_no, line)`` rows.

    ``line_no`` is the line number within a file; ``position`` is the line number across all files in
    name order. Each block is read sequentially by one task, so only blocks need sorting, not lines.
    """
    lines_df = checkpoint(
        read_lines(spark, path).withColumn("arrival", monotonically_increasing_id())
    )
    blocks_df, n_blocks = checkpoint_with_count(
        lines_df.groupBy(*_BLOCK_KEY).agg(
            count("*").alias("n_lines"), F.max("arrival").alias("last_arrival")
        )
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_ends_df = running_total(blocks_df, "n_lines", *_BLOCK_KEY).withColumn(
        "last_line_no", last_line_no
    )
    remaining_lines = col("last_arrival") - col("arrival")
    return skew_join(lines_df, block_ends_df, _BLOCK_KEY, table_rows=n_blocks).select(
        (col("running_total") - remaining_lines).alias("position"),
        "file_name",
        (col("last_line_no") - remaining_lines).alias("line_no"),
        "line",
    )


def write_lines(lines_df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the ``line`` column as UTF-8 text, one file per partition, named in partition order."""
    raise_if_exists(lines_df.sparkSession, path, overwrite=overwrite)
    lines_df.select("line").write.mode(save_mode(overwrite)).text(path)
