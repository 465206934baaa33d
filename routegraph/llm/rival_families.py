"""Avoid pairwise comparisons between large near-duplicate clusters that only share a template.

A cluster (the ``family`` column) is a set of texts already known to be connected. Large clusters in the same group
are *competing*, and a shingle that occurs in only one of them is *exclusive*. For texts in different competing
clusters, exclusive shingles add to the union but never to the intersection. Counting them takes linear time and
gives an upper bound on a text's Jaccard similarity to every member of the other clusters. Pruning by this bound
produces no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    first,
    lead,
    pmod,
    row_number,
    when,
)

from routegraph.llm.prefix_groups import SimilarityConfig
from routegraph.llm.ragged import bounds_of, segment_sums, to_lists
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import discard, spill

# Counting costs about as much as replicating every text to this many tiles, so it does not pay off for fewer.
MIN_RIVAL_BLOCKS = 4

FAMILY = ["group", "family"]
_BLOCK = [*FAMILY, "block"]
_BLOCK_FIELDS = "group bigint, family string, block bigint"


def find_competing_clusters(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(group, family, n_own)`` for each competing cluster in ``members``; ``n_own`` is its block count."""
    sizes = (
        members.filter("family is not null")
        .groupBy(*FAMILY)
        .agg(similarity.n_blocks().alias("n_own"))
    )
    group_window = Window.partitionBy("group")
    blocks_excluding_largest = F.sum("n_own").over(group_window) - F.max("n_own").over(
        group_window
    )
    large_clusters = sizes.filter("n_own > 1").withColumn(
        "is_rival", blocks_excluding_largest >= MIN_RIVAL_BLOCKS
    )
    return large_clusters.filter("is_rival").drop("is_rival")


def _count_exclusive_shingles(blocks: DataFrame, order: Broadcast) -> DataFrame:
    """Spill the rows of ``blocks`` with ``text`` replaced by ``n_private``, its number of exclusive shingles.

    Shingles are deduplicated per block, so those repeated within a cluster are not shuffled once per text.
    """

    def collect_shingles(block: pa.Table) -> pa.Table:
        shingles = np.unique(order.value.sets(block["text"].combine_chunks())[0])
        return block.select(_BLOCK)[:1].append_column(
            "shingles", to_lists(shingles, bounds_of([len(shingles)]))
        )

    def count_exclusive(block: pa.Table, shared: pa.Table) -> pa.Table:
        shingles, bounds = order.value.sets(block["text"].combine_chunks())
        n_exclusive = segment_sums(
            np.isin(shingles, shared["shingle"].to_numpy(), invert=True), bounds
        )
        return block.drop_columns("text").append_column(
            "n_private", pa.array(n_exclusive)
        )

    shingle_sets = spill(
        blocks.groupBy(*_BLOCK).applyInArrow(
            collect_shingles, f"{_BLOCK_FIELDS}, shingles array<bigint>"
        )
    )
    exploded = shingle_sets.select(*_BLOCK, explode("shingles").alias("shingle"))
    cluster_counts = exploded.groupBy("group", "shingle").agg(
        count_distinct("family").alias("n_families")
    )
    shared = skew_join(
        exploded,
        cluster_counts.filter("n_families > 1"),
        ["group", "shingle"],
        "left_semi",
    )
    schema = f"{_BLOCK_FIELDS}, key bigint, n_shingles bigint, n_private bigint"
    counts = spill(
        blocks.groupBy(*_BLOCK)
        .cogroup(shared.groupBy(*_BLOCK))
        .applyInArrow(count_exclusive, schema)
    )
    discard(shingle_sets)
    return counts


def _filter_by_similarity_bound(counts: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members that could reach ``threshold``, given the lowest exclusive shingle count in any other cluster."""
    window = Window.partitionBy("group").orderBy("least", "family")
    second_min = when(row_number().over(window) == 1, lead("least").over(window))
    min_counts = counts.groupBy(*FAMILY).agg(F.min("n_private").alias("least"))
    min_counts = min_counts.select(
        *FAMILY,
        second_min.otherwise(first("least").over(window)).alias("least_of_others"),
    )
    max_overlap = col("n_shingles") - col("n_private")
    min_union = col("n_shingles") + col("least_of_others")
    return skew_join(counts, min_counts, FAMILY).filter(
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )


def find_bridge_candidates(
    members: DataFrame, texts: DataFrame, order: Broadcast, threshold: Fraction
) -> DataFrame:
    """Spill ``(group, key)`` for the members that may be linked to another competing cluster.

    ``members (group, family, key, n_shingles, n_own)`` holds all members of the clusters returned by
    ``find_competing_clusters``, and ``texts`` has one ``text`` for each of their keys.
    """
    blocks = members.withColumn("block", pmod(F.hash("key"), col("n_own")))
    counts = _count_exclusive_shingles(
        skew_join(blocks, texts, "key").select(*_BLOCK, "key", "n_shingles", "text"),
        order,
    )
    candidates = spill(
        _filter_by_similarity_bound(counts, threshold).select("group", "key")
    )
    discard(counts)
    return candidates
