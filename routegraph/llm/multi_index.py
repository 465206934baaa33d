"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

See M. Norouzi, A. Punjani and D. J. Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012. Two
close fingerprints are within an even smaller distance in at least one segment. Each segment therefore gets a
hash table, each fingerprint probes a small Hamming ball around its segment value, and candidates are verified
on all 64 bits.

A table is partitioned into *shards* by the leading bits of its segment, and each shard into *pages* of bounded
size. The ball is enumerated in two steps: Spark flips the leading bits to join each page with the pages of
neighbouring shards, and the task flips the remaining bits. Only packed fingerprints are shuffled, never probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    shiftright,
    xxhash64,
)

from routegraph.functions.scalars import array_literal
from routegraph.llm.prefix_tree import label_connected_components
from routegraph.llm.ragged import bounds_of, parent_indices, concat_ranges, segment_sums
from routegraph.plans.joins import skew_join, union_all
from routegraph.plans.layout import partition_count
from routegraph.plans.scratch import checkpoint, discard, spill

PAGE_FINGERPRINTS = 16_384
# Approximate probes held in memory per task. Candidates use smaller batches, since each batch may prune later ones.
_MAX_CELLS, _PROBES_PER_MATCH = 1 << 19, 8


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at bit ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self.shift) & ((1 << self.width) - 1)


def plan_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Choose segments so that any pair within ``max_distance`` is within the radius of at least one segment."""
    bit_ranges = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segments = (
        Segment(low, high - low, (max_distance - i) // n_segments)
        for i, (low, high) in enumerate(bit_ranges)
    )
    return [segment for segment in segments if segment.radius >= 0]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit integers with at most ``radius`` bits set."""
    bits = [1 << bit for bit in range(width)]
    return [
        sum(set_bits)
        for n_set in range(radius + 1)
        for set_bits in combinations(bits, n_set)
    ]


def _probe_buckets(
    queries: np.ndarray, buckets: pd.Index, segment: Segment
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of query indices and the buckets in their Hamming balls, nearest buckets first."""
    ball = np.array(hamming_ball(segment.width, segment.radius))
    batch_size = _MAX_CELLS // len(ball) + 1
    for start in range(0, len(queries), batch_size):
        values = segment.of(queries[start : start + batch_size])
        bucket_ids = buckets.get_indexer((ball[:, None] ^ values).ravel())
        hits = np.flatnonzero(bucket_ids >= 0)
        # Exact bucket matches usually link a near-duplicate to its cluster, which prunes candidates in other buckets.
        for hit_batch in np.split(hits, [hits.searchsorted(len(values))]):
            yield start + hit_batch % len(values), bucket_ids[hit_batch]


def _fetch(
    askers: np.ndarray,
    buckets: np.ndarray,
    entries: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
) -> tuple[int, np.ndarray]:
    """Pair one batch of queries (``askers``) with the ``entries`` of their ``buckets``.

    Returns the number of queries consumed and the candidate pairs. Pairs within the current largest component
    add no connectivity and are skipped. In a cluster of near-duplicates, this soon covers almost all pairs.
    """
    is_outside = labels != np.bincount(labels).argmax()
    sorted_entries = entries[
        np.argsort(2 * parent_indices(bounds) - is_outside[entries], kind="stable")
    ]
    sizes = np.where(
        is_outside[askers],
        np.diff(bounds)[buckets],
        segment_sums(is_outside[entries], bounds)[buckets],
    )
    batch = slice(np.cumsum(sizes).searchsorted(_MAX_CELLS // _PROBES_PER_MATCH) + 1)
    candidates = sorted_entries[concat_ranges(bounds[buckets[batch]], sizes[batch])]
    return batch.stop, np.column_stack(
        [np.repeat(askers[batch], sizes[batch]), candidates]
    )


def _link_page_pair(
    queries: np.ndarray, table: np.ndarray, segment: Segment, max_distance: int
) -> pa.RecordBatch:
    """Return at most one link per fingerprint, preserving the connected components of the verified matches."""
    table = table[np.argsort(segment.of(table))]
    values, sizes = np.unique(segment.of(table), return_counts=True)
    nodes, node_ids = np.unique(np.append(queries, table), return_inverse=True)
    labels = np.arange(len(nodes))
    entries = node_ids[len(queries) :]
    bounds = bounds_of(sizes)
    for positions, buckets in _probe_buckets(queries, pd.Index(values), segment):
        query_ids = node_ids[positions]
        while len(query_ids):
            n_consumed, pairs = _fetch(query_ids, buckets, entries, bounds, labels)
            distances = np.bitwise_count(
                (nodes[pairs[:, 0]] ^ nodes[pairs[:, 1]]).view(np.uint64)
            )
            labels = label_connected_components(
                len(nodes), labels[pairs[distances <= max_distance]]
            )[labels]
            query_ids = query_ids[n_consumed:]
            buckets = buckets[n_consumed:]
    has_parent = nodes[labels] != nodes
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[labels[has_parent]]})


def _build_pages(
    fingerprints: DataFrame, segment: Segment, shard_bits: int, page_size: int
) -> DataFrame:
    """Build and spill ``(shard, page, members)``. Shards skewed by near-duplicates are split into more pages."""
    leading_bits = shiftright("fingerprint", segment.shift + segment.width - shard_bits)
    sharded = fingerprints.select(
        "fingerprint", leading_bits.bitwiseAND((1 << shard_bits) - 1).alias("shard")
    )
    page_counts = sharded.groupBy("shard").agg(
        ceil(count("*") / page_size).alias("n_pages")
    )
    page = pmod(xxhash64("fingerprint"), col("n_pages")).alias("page")
    paged = skew_join(
        sharded, page_counts, "shard", table_rows=1 << shard_bits
    ).groupBy("shard", page)
    return spill(paged.agg(collect_list("fingerprint").alias("members")))


def _search_segment_table(
    pages: DataFrame, segment: Segment, shard_bits: int, max_distance: int, n_tasks: int
) -> DataFrame:
    """Find the links in one segment's table. Distance is symmetric, so each page pair is compared only once."""
    flip = explode(
        array_literal(hamming_ball(shard_bits, segment.radius), "bigint")
    ).alias("flip")
    left_keys = ["shard", "page"]
    right_keys = ["other_shard", "other_page"]
    pairs = pages.select(*left_keys, flip).withColumn(
        "other_shard", col("shard").bitwiseXOR(col("flip"))
    )
    pairs = pairs.join(pages.select(*left_keys).toDF(*right_keys), "other_shard").where(
        array(*left_keys) <= array(*right_keys)
    )
    page_pairs = skew_join(
        skew_join(pairs, pages, left_keys), pages.toDF(*right_keys, "table"), right_keys
    )

    def link_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flip_mask, queries, table in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            subsegment = Segment(
                segment.shift,
                segment.width - shard_bits,
                segment.radius - flip_mask.as_py().bit_count(),
            )
            yield _link_page_pair(
                queries.values.to_numpy(),
                table.values.to_numpy(),
                subsegment,
                max_distance,
            )

    repartitioned = page_pairs.repartition(n_tasks, *left_keys, *right_keys)
    return repartitioned.select("flip", "members", "table").mapInArrow(
        link_pages, "src bigint, dst bigint"
    )


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    page_size: int = PAGE_FINGERPRINTS,
) -> DataFrame:
    """Return checkpointed ``(src, dst)`` links that span each component of close, distinct ``fingerprint`` values.

    Two fingerprints are close if they differ in at most ``max_distance`` bits. The other arguments affect
    performance but not the components: two segments keep false candidates rare up to billions of fingerprints,
    while more segments shrink the Hamming balls, which is necessary for larger distances.
    """
    if not (0 <= max_distance < 64 and 2 <= n_segments <= 64 and page_size > 0):
        raise ValueError(
            "The distance must be 0 to 63, the segments 2 to 64, and a page not empty"
        )
    n_fingerprints = fingerprints.count()
    n_tasks = partition_count(fingerprints.sparkSession, n_fingerprints)
    tables = []
    links = []
    for segment in plan_segments(n_segments, max_distance):
        shard_bits = min((n_fingerprints // page_size).bit_length(), segment.width)
        tables.append(_build_pages(fingerprints, segment, shard_bits, page_size))
        links.append(
            _search_segment_table(
                tables[-1], segment, shard_bits, max_distance, n_tasks
            )
        )
    distinct_links = checkpoint(union_all(links).distinct(), free_shuffles=True)
    for pages in tables:
        discard(pages)
    return distinct_links
