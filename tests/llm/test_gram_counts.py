"""Test merging, lookups and memory usage of n-gram count tables."""

import tracemalloc

import numpy as np

from routegraph.llm import gram_counts
from routegraph.llm.gram_counts import (
    NgramCountIndex,
    merge_shard,
    pack_keys,
    unpack_keys,
)

SHIFTS = 2 * np.arange(6)


def _pack_counts(keys, rows):
    is_overflow = rows.max(axis=1) > 3
    return pack_keys(
        keys,
        np.where(is_overflow, -1, rows @ (1 << SHIFTS)).astype(np.int16),
        rows[is_overflow],
    )


def _unpack_counts(codes, overflow_rows):
    rows = codes[:, None] >> SHIFTS & 3
    rows[codes < 0] = overflow_rows
    return rows


def test_merge_keeps_rows_with_unique_keys_packed():
    keys = np.unique(
        np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    )
    rows = np.tile([1, 3, 0, 0, 0, 0], (len(keys), 1))
    parts = [(1, _pack_counts(keys[offset::4], rows[offset::4])) for offset in range(4)]
    tracemalloc.start()
    try:
        ((_, merged),), _ = merge_shard(0, parts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    merged_keys, *merged_rows = unpack_keys(merged)
    assert np.array_equal(merged_keys, keys) and np.array_equal(
        _unpack_counts(*merged_rows), rows
    )
    assert peak_bytes < 1.5 * rows.nbytes


def test_lookups_sum_across_tables_when_keys_differ_only_in_low_bits():
    rng = np.random.default_rng(1)
    keys = np.array(
        [*range(300), *range(2**63, 2**63 + 300), *range(2**64 - 300, 2**64)], np.uint64
    )
    tables = rng.choice([0, 1, 3, 70_000], (3, len(keys), 6), p=[0.6, 0.3, 0.08, 0.02])
    tables *= rng.random((3, len(keys), 1)) < 0.5
    packed = [
        _pack_counts(keys[rows.any(axis=1)], rows[rows.any(axis=1)]) for rows in tables
    ]
    ((_, merged),), _ = merge_shard(0, [(1, data) for data in packed])
    for key_slice in (slice(None), slice(310, 590, 3), slice(400, 401)):
        for index in (NgramCountIndex(packed), NgramCountIndex([merged])):
            assert np.array_equal(
                _unpack_counts(*index.of(keys[key_slice])),
                tables.sum(axis=0)[key_slice],
            )
    assert not _unpack_counts(*NgramCountIndex([]).of(keys)).any()

    repeated_keys = rng.choice(keys, 5000)
    unique_indices, group_ids = gram_counts.groups(repeated_keys)
    assert np.array_equal(
        repeated_keys[unique_indices], np.unique(repeated_keys)
    ) and np.array_equal(repeated_keys[unique_indices][group_ids], repeated_keys)
