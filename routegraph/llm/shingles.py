"""Build sets of hashed word n-grams (shingles), sorted in a corpus-wide order with the rarest first."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, log2

from routegraph.llm.lookups import LookupTable, find_count_cutoff
from routegraph.llm.ragged import (
    bounds_of,
    parent_indices_at,
    concat_ranges,
    segment_sums,
)
from routegraph.llm.tasks import flat_map_batches, iter_slices_by_bytes
from routegraph.llm.words import TokenizedTexts, chain
from routegraph.plans.scratch import discard, spill

MAX_FREQUENT_SHINGLES = 250_000
# The bits above a shingle's hash store the logarithm of its frequency.
HASH_BITS = 58
_MAX_LEVEL = 31
# A task emits a shingle if it occurs in at least _MIN_HOLDERS texts within a slice of _COUNTING_BYTES.
_MIN_HOLDERS, _COUNTING_BYTES = 3, 16 << 20


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and their count per text; a non-blank text under ``width`` words is one shingle."""
    tokens = TokenizedTexts.of(texts)
    n_words = np.diff(tokens.bounds)
    hashes = padded = np.insert(
        tokens.hashes(), np.repeat(tokens.bounds[1:], width - 1), 0
    )
    for offset in range(1, width):
        hashes = chain(hashes[:-1], padded[offset:])
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    starts = tokens.bounds[:-1] + (width - 1) * np.arange(len(sizes))
    return (hashes[concat_ranges(starts, sizes)] >> (64 - HASH_BITS)).view(
        np.int64
    ), sizes


def _sort_and_deduplicate(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = bounds_of(sizes)
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.diff(values, prepend=-1) != 0
    is_first[bounds[:-1][sizes > 0]] = True
    return values[is_first], bounds_of(segment_sums(is_first, bounds))


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by frequency ``level``, then by hash. Shingles not in ``frequent`` have level 0."""

    width: int
    frequent: LookupTable

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in sorted order, with their bounds."""
        hashes, sizes = _hash_shingles(texts, self.width)
        levels = self.frequent["level"].take(self.frequent.rows_of(hashes))
        return _sort_and_deduplicate(hashes | levels << HASH_BITS, sizes)

    def holders(self, shingles: np.ndarray) -> np.ndarray:
        """Return the key of a text containing each frequent shingle; shingles of one passage usually share a key."""
        return self.frequent["holder"][
            self.frequent.rows_of(shingles & ((1 << HASH_BITS) - 1))
        ]


def _count_repeated_shingles(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the shingles in at least ``_MIN_HOLDERS`` texts, with their document counts and minimum text keys."""
    parts = (batch[part] for part in iter_slices_by_bytes(batch["text"]))
    shingle_sets = [
        (
            part["key"].to_numpy(),
            *_sort_and_deduplicate(*_hash_shingles(part["text"], width)),
        )
        for part in parts
    ]
    all_shingles = np.concatenate([shingles for _, shingles, _ in shingle_sets])
    all_shingles.sort()
    shifted = all_shingles[_MIN_HOLDERS - 1 :]
    repeated, counts = np.unique(
        shifted[shifted == all_shingles[: len(shifted)]], return_counts=True
    )
    lookup = LookupTable(pa.table({"shingle": repeated}))
    min_keys = np.full(len(repeated), np.iinfo(np.int64).max)
    for keys, shingles, bounds in shingle_sets:
        row_indices = lookup.rows_of(shingles)
        match_positions = np.flatnonzero(row_indices >= 0)
        np.minimum.at(
            min_keys,
            row_indices[match_positions],
            keys[parent_indices_at(bounds, match_positions)],
        )
    return [repeated, counts + _MIN_HOLDERS - 1, min_keys]


def build_shingle_order(
    texts: DataFrame, width: int, max_frequent: int = MAX_FREQUENT_SHINGLES
) -> ShingleOrder:
    """Build a ``ShingleOrder`` from the most frequent shingles in ``texts (key, text)``.

    The similarity join is exact under any order, so missing a frequent shingle only affects performance.
    """
    schema = "shingle bigint, n bigint, holder bigint"
    partial_counts = flat_map_batches(
        texts.select("key", "text"),
        schema,
        lambda batch: _count_repeated_shingles(batch, width),
        _COUNTING_BYTES,
    )
    counts = spill(
        partial_counts.groupBy("shingle").agg(
            F.sum("n").alias("n"), F.min("holder").alias("holder")
        )
    )
    top_shingles = counts.filter(
        col("n") > find_count_cutoff(counts, "n", max_frequent)
    )
    level = least(floor(log2("n")), lit(_MAX_LEVEL))
    frequent = top_shingles.select("shingle", level.alias("level"), "holder").toArrow()
    discard(counts)
    return ShingleOrder(width, LookupTable(frequent))
