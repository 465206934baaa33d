"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
# Maximum Bloom filter size in 64-bit words, and the hash offsets from which a key's bit positions are read.
_BLOOM_FILTER_SIZE = 1 << 19
_PROBE_SHIFTS = (40, 46, 52)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``rows``, which may have hot keys such as hub nodes, with ``table``.

    The table is broadcast if ``table_rows`` is given and small enough. Otherwise adaptive query
    execution (AQE) splits the skewed partitions. AQE only does so if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning, so an adjacent aggregation
    on the same key would disable it. Adding a hash of the key as an extra join key prevents that.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Re-alias the columns: Spark cannot distinguish a partitioned checkpoint's columns from its source's.
    table = table.toDF(*table.columns)
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, how)
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def bloom_prefilter(table: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``table`` to the keys found in ``rows``, allowing false positives. Key types must match.

    A bounded-size Bloom filter prunes a large table during the scan, so a subsequent join shuffles less data.
    """
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _PROBE_SHIFTS
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, i) for i in bit_positions),
    )
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_SIZE - 1)
    bloom_filter = rows.groupBy(word_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def join_endpoints(
    edges: DataFrame, nodes: DataFrame, how: str = "inner", by: Sequence[str] = ()
) -> DataFrame:
    """Join ``nodes`` (keyed by ``node``) to both edge endpoints, adding each column ``x`` as ``src_x`` and ``dst_x``.

    With ``by``, ``nodes`` has one row per group and node, and each edge is returned once per group.
    """
    value_columns = [name for name in nodes.columns if name not in (*by, "node")]

    def alias_nodes(endpoint: str) -> DataFrame:
        renamed = (col(name).alias(f"{endpoint}_{name}") for name in value_columns)
        return nodes.select(*by, col("node").alias(endpoint), *renamed)

    return skew_join(
        skew_join(edges, alias_nodes("src"), "src", how),
        alias_nodes("dst"),
        [*by, "dst"],
        how,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
