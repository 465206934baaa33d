"""Distributed row numbers, ranks and running totals that never move a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from routegraph.functions.scalars import array_literal
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import checkpoint, discard

# Spark pads part-file numbers to five digits, so beyond this limit filename order would not match data order.
MAX_SORTED_PARTS = 100_000
# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Stable-sort into range partitions, adding the partition id ``_part`` and in-partition ``_index``.

    The input row id is the final sort key, which lets a run of equal rows span partitions. It is
    checkpointed first so that task retries cannot assign different ids.
    """
    indexed = checkpoint(df.withColumn("_arrival", monotonically_increasing_id()))
    position_cols = {
        "_part": spark_partition_id(),
        "_index": monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    result = checkpoint(
        indexed.orderBy(*order, "_arrival").drop("_arrival").withColumns(position_cols)
    )
    if result.rdd.getNumPartitions() > MAX_SORTED_PARTS:
        discard(result)
        ranges = indexed.repartitionByRange(MAX_SORTED_PARTS, *order, "_arrival")
        result = checkpoint(
            ranges.sortWithinPartitions(*order, "_arrival")
            .drop("_arrival")
            .withColumns(position_cols)
        )
    discard(indexed)
    return result


def _partition_prefix_sum(sorted_df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding partitions. Collects one total per partition."""
    sums = dict(sorted_df.groupBy("_part").agg(F.sum(value)).collect())
    offsets = accumulate(
        (sums.get(part, 0) for part in range(max(sums, default=0))), initial=0
    )
    return array_literal(list(offsets), "bigint")[col("_part")]


def number_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Stable-sort ``df`` and prepend a 1-based ``position`` column."""
    sorted_df = _range_partition_and_sort(df, order)
    position = _partition_prefix_sum(sorted_df, lit(1)) + col("_index") + 1
    return sorted_df.select(position.alias("position"), *df.columns)


def number_rows_per_group(df: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """Like ``number_rows``, but restart ``position`` in each ``group``. Supports groups of any size."""
    numbered = number_rows(df, group, *order)
    group_starts = numbered.groupBy(group).agg(F.min("position").alias("_first"))
    position = col("position") - col("_first") + 1
    return skew_join(numbered, group_starts, group).select(
        position.alias("position"), *df.columns
    )


def running_total(df: DataFrame, value_col: str, *order: Column | str) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of the integer column ``value_col``."""
    sorted_df = _range_partition_and_sort(df, order)
    local_total = F.sum(value_col).over(Window.partitionBy("_part").orderBy("_index"))
    total = _partition_prefix_sum(sorted_df, col(value_col)) + local_total
    return sorted_df.select(*df.columns, total.alias("running_total"))


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add their ``rank``.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
