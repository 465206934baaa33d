"""Build candidate groups by prefix filtering, so that any two similar texts share at least one group.

Under a global shingle order, the prefixes of two similar sets must overlap (S. Chaudhuri, V. Ganti and
R. Kaushik, "A Primitive Operator for Similarity Joins", 2006). Texts that share a prefix shingle form a
group. Each group is keyed by one of its texts rather than by the shingle, so a text and its
near-duplicates share a few groups instead of hundreds.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, inline, least, when

from routegraph.llm.ragged import (
    bounds_of,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_lists,
)
from routegraph.llm.shingles import HASH_BITS, MAX_FREQUENT_SHINGLES, ShingleOrder
from routegraph.llm.tasks import add_columns, flat_map_batches, iter_slices_by_bytes
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import checkpoint, discard

_POSTING_BYTES = 16 << 20
_POSTINGS_PER_SHARD = 500_000
_SHARDS_PER_COUNT_BUCKET = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings: texts match if their ``width``-word shingle sets reach the Jaccard ``threshold``.

    The other attributes limit memory use and do not affect results: each block of a group holds at most
    about ``block_texts`` texts or ``block_shingles`` shingles, and up to ``max_frequent`` shingles are
    broadcast.
    """

    width: int = 5
    threshold: float = 0.75
    block_texts: int = 512
    block_shingles: int = 250_000
    max_frequent: int = MAX_FREQUENT_SHINGLES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding does not drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with any match, which is also the minimum size of that match."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    def early_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of the first shingles shared with a match must fall within each set's prefix.

        One is enough for correctness. Requiring more lengthens the prefix slightly, but prunes texts that
        share only a short passage with others, and groups based on a few coincidental matches.
        """
        return 1 + self.least_overlap(sizes) // 16

    def prefixes(
        self, order: ShingleOrder, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's shingle set size, the flattened prefix shingles, and their bounds."""
        shingles, bounds = order.sets(texts)
        sizes = np.diff(bounds)
        lengths = np.minimum(
            sizes - self.least_overlap(sizes) + self.early_overlap(sizes), sizes
        )
        return sizes, shingles[concat_ranges(bounds[:-1], lengths)], bounds_of(lengths)

    def n_blocks(self, fill_factor: float = 1.0) -> Column:
        """Return an aggregate expression for the number of blocks a group needs at the given ``fill_factor``."""
        full_blocks = greatest(
            F.sum("n_shingles") / self.block_shingles, count("*") / self.block_texts
        )
        return least(ceil(full_blocks / fill_factor), count("*"))


def compute_prefix_stats(
    texts: DataFrame, order: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Replace ``text`` with the prefix statistics that can be computed without a shuffle.

    Adds ``n_shingles``, ``groups (group, n_shared)`` for the frequent prefix shingles, ``n_rare`` (the
    number of remaining prefix shingles), and ``n_needed`` (the minimum overlap between this prefix and
    the prefix of any matching text).
    """

    def compute_batch_stats(batch: pa.Array) -> tuple:
        sizes, prefixes, bounds = config.prefixes(order.value, batch)
        is_frequent = prefixes >> HASH_BITS > 0
        codes, groups = pd.factorize(order.value.holders(prefixes[is_frequent]))
        pairs, counts = np.unique(
            parent_indices(bounds)[is_frequent] << 32 | codes, return_counts=True
        )
        group_counts = pa.record_batch(
            {"group": groups[pairs & 0xFFFFFFFF], "n_shared": counts}
        ).to_struct_array()
        group_lists = to_lists(
            group_counts, np.searchsorted(pairs >> 32, np.arange(len(bounds)))
        )
        return (
            sizes,
            group_lists,
            segment_sums(~is_frequent, bounds),
            config.early_overlap(config.least_overlap(sizes)),
        )

    groups_type = "array<struct<group: bigint, n_shared: bigint>>"
    schema = f"n_shingles bigint, groups {groups_type}, n_rare bigint, n_needed bigint"
    return add_columns(texts, schema, compute_batch_stats, "text").drop("text")


def _pack_by_bin(bins: np.ndarray, *columns: np.ndarray) -> list:
    """Group ``columns`` by bin, giving one row per bin with its id and a list of values for each column."""
    order = np.sort(bins << 32 | np.arange(len(bins))) & 0xFFFFFFFF
    bounds = np.append(np.flatnonzero(np.diff(bins[order], prepend=-1)), len(bins))
    return [
        bins[order[bounds[:-1]]],
        *(to_lists(column[order], bounds) for column in columns),
    ]


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy() for name in names]


def _sum_shared_counts(
    groups: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    grouped = pa.table({"group": groups, "key": keys, "n": counts}).group_by(
        ["group", "key"], use_threads=False
    )
    return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n_shared"})


def _build_postings(
    batch: pa.RecordBatch, order: ShingleOrder, config: SimilarityConfig, n_shards: int
) -> list:
    """Build ``(shingle, text key)`` postings for the rare prefix shingles, packed into one row per shard."""
    chunks = []
    for row_slice in iter_slices_by_bytes(batch["text"]):
        _, prefixes, bounds = config.prefixes(order, batch["text"][row_slice])
        is_rare = prefixes >> HASH_BITS == 0
        chunks.append(
            (
                prefixes[is_rare],
                batch["key"][row_slice].to_numpy()[parent_indices(bounds)[is_rare]],
            )
        )
    shingles, keys = map(np.concatenate, zip(*chunks))
    tags, shards = np.divmod(shingles, n_shards)
    # 32 bits are enough within a shard: a hash collision can only add a comparison.
    return _pack_by_bin(shards, tags.astype(np.int32), keys)


def _count_shared_postings(shard: pa.Table, n_buckets: int) -> pa.Table:
    """Count each text's shared postings per group (the shingle's smallest text key), bucketed by text key."""
    tags, keys = _flatten_list_columns(shard, "tags", "keys")
    codes, unique_tags = pd.factorize(tags)
    min_keys = np.full(len(unique_tags), np.iinfo(np.int64).max)
    is_shared = np.zeros(len(unique_tags), bool)
    np.minimum.at(min_keys, codes, keys)
    is_shared[codes[keys != min_keys[codes]]] = True
    shared_indices = np.flatnonzero(is_shared[codes])
    totals = _sum_shared_counts(
        min_keys[codes[shared_indices]],
        keys[shared_indices],
        np.ones_like(shared_indices),
    )
    groups, keys, counts = (
        totals[name].to_numpy() for name in ("group", "key", "n_shared")
    )
    return pa.table(
        _pack_by_bin(keys % n_buckets, groups, keys, counts),
        ["tally", "groups", "keys", "counts"],
    )


def _count_shared_rare_shingles(postings: DataFrame, n_buckets: int) -> DataFrame:
    """Return ``(group, key, n_shared)``. A text has counts in most shards, so they are also packed for the shuffle."""
    schema = (
        "tally bigint, groups array<bigint>, keys array<bigint>, counts array<bigint>"
    )
    counts = postings.groupBy("shard").applyInArrow(
        lambda shard: _count_shared_postings(shard, n_buckets), schema
    )
    return counts.groupBy("tally").applyInArrow(
        lambda bucket: _sum_shared_counts(
            *_flatten_list_columns(bucket, "groups", "keys", "counts")
        ),
        "group bigint, key bigint, n_shared bigint",
    )


def _prune_memberships(prefix_stats: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Return ``(group, key, n_shingles)`` memberships, dropping those not needed to find any match.

    A text that shares fewer than ``n_needed`` prefix shingles in total has no match. Any other text can
    be dropped from its lowest-overlap groups as long as they total less than half that number. Its match
    is pruned the same way, so the pair still shares a group through at least one shingle.
    """
    # Postings of exact duplicates add up, but different texts with the same key must not count as duplicates.
    n_copies = when(F.min("digest") == F.max("digest"), count("*")).otherwise(1)
    size_aggs = F.max("n_shingles").alias("n_shingles"), F.min("n_needed").alias(
        "n_needed"
    )
    text_stats = prefix_stats.groupBy("key").agg(*size_aggs, n_copies.alias("n_copies"))
    overlaps = prefix_stats.select("key", inline("groups")).unionByName(rare_counts)
    overlaps = (
        overlaps.groupBy("key", "group")
        .agg(F.sum("n_shared").alias("n_shared"))
        .join(text_stats, "key")
    )

    by_key = Window.partitionBy("key")
    min_overlap = col("n_needed") * col("n_copies")
    total, running_total = (
        F.sum("n_shared").over(window)
        for window in (by_key, by_key.orderBy("n_shared", "group"))
    )
    flagged = overlaps.withColumn(
        "needed", (total >= min_overlap) & (2 * running_total >= min_overlap)
    )
    return flagged.where("needed").select("group", "key", "n_shingles")


def build_group_members(
    texts: DataFrame,
    prefix_stats: DataFrame,
    order: Broadcast,
    config: SimilarityConfig,
) -> DataFrame:
    """Return checkpointed ``(group, key, n_shingles, n_blocks)`` rows for groups with more than one text.

    Frequent shingles bypass the shuffle, so no shard gets a hot key.
    """
    n_postings = prefix_stats.agg(F.sum("n_rare")).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_postings // _POSTINGS_PER_SHARD + n_partitions
    postings = flat_map_batches(
        texts.select("key", "text"),
        "shard bigint, tags array<int>, keys array<bigint>",
        lambda batch: _build_postings(batch, order.value, config, n_shards),
        _POSTING_BYTES,
    )
    rare_counts = _count_shared_rare_shingles(
        postings, n_shards // _SHARDS_PER_COUNT_BUCKET + 1
    )
    members = checkpoint(
        _prune_memberships(prefix_stats, rare_counts), free_shuffles=True
    )
    n_blocks = config.n_blocks().alias("n_blocks")
    groups = members.groupBy("group").agg(n_blocks, count("*").alias("n_texts"))
    result = checkpoint(
        skew_join(members, groups.where("n_texts > 1").drop("n_texts"), "group")
    )
    discard(members)
    return result
