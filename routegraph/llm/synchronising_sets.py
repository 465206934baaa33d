"""Find all maximal repetitions (runs) in sequences of word hashes using string synchronising sets.

D. Kempa and T. Kociumaka, "String Synchronizing Sets", 2019. At *scale* t, a position is selected if the minimum
hash among the t-word windows in its next 2t words belongs to the first or last window. Selection is therefore
consistent across equal contexts, and any 3t - 1 words contain a selected position. A repetition with a period of
at least 3t - 1 thus appears as two selected positions with equal contexts, one period apart. The scale doubles
on each iteration, and each scale covers the periods below the minimum period of the next.

Windows inside a periodic *region*, a repetition with a period of at most t / 3, are excluded because they would
produce too many selected positions. The shortest periods are therefore detected separately, as are repetitions
that span two adjacent regions. Expected time per scale is linear, however repetitive the text is.

Runs are stored as the ``(start, end, period)`` columns of an array.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from routegraph.llm.ragged import bounds_of, parent_indices_at, concat_ranges
from routegraph.llm.words import chain, mix64

_INITIAL_SCALE = 2
_SENTINEL_HASH = np.iinfo(np.uint64).max
# Approximate limit on the number of words compared at once when extending matches.
_MAX_CELLS = 1 << 20


def _min_period(scale: int) -> int:
    return 3 * scale - 1


def _find_short_period_repeats(words: np.ndarray, period: int) -> np.ndarray:
    """Find all maximal intervals with a given short period by comparing the sequence with a shifted copy."""
    edges = np.flatnonzero(
        np.diff(words[period:] == words[:-period], prepend=False, append=False)
    )
    return np.stack(
        [edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)]
    )


def build_synchronising_set(
    windows: np.ndarray, regions: np.ndarray, scale: int
) -> np.ndarray:
    """Return the synchronising positions, given the hashes of all ``windows`` of ``scale`` words."""
    ranks = windows >> 1
    ranks[concat_ranges(regions[0], regions[1] - regions[0] - scale + 1)] = (
        _SENTINEL_HASH
    )
    sliding_min, width = ranks, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _SENTINEL_HASH)
    )


def _find_run_candidates(
    positions: np.ndarray, contexts: np.ndarray, scale: int
) -> np.ndarray:
    """Return ``(position, period)`` columns for equal contexts whose distance is in this scale's period range."""
    order = np.argsort(contexts, kind="stable")
    positions = positions[order]
    contexts = contexts[order]
    left = np.flatnonzero(contexts[1:] == contexts[:-1])
    candidates = []
    for offset in count(1):
        left = left[left + offset < len(positions)]
        periods = positions[left + offset] - positions[left]
        is_match = (contexts[left + offset] == contexts[left]) & (
            periods < _min_period(2 * scale)
        )
        left, periods = left[is_match], periods[is_match]
        candidates.append(
            np.stack([positions[left], periods])[:, periods >= _min_period(scale)]
        )
        if not len(left):
            return np.hstack(candidates)


def _longest_common_extension(
    words: np.ndarray,
    starts: np.ndarray,
    periods: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive words from ``starts`` in direction ``step`` that recur one period later, up to ``limits``."""
    lengths = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    n_compared = 0
    while len(active):
        stride = min(n_compared + 4, _MAX_CELLS // len(active) + 1)
        indices = starts[active, None] + step * np.arange(
            n_compared, n_compared + stride
        )
        matches = words.take(indices, mode="clip") == words.take(
            indices + periods[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        n_compared = n_compared + stride
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match & (n_compared < limits[active])]
    return np.minimum(lengths, limits)


def _extend_candidates(words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Extend candidates in both directions, stopping at the next one with the same period to avoid rescanning."""
    positions, periods = candidates[:, np.lexsort(candidates)]
    unlimited = np.full(len(positions), len(words))
    limits = np.where(
        np.diff(periods, append=0) == 0, np.diff(positions, append=0), unlimited
    )
    forward = _longest_common_extension(words, positions, periods, 1, limits)
    is_last = forward < limits
    is_first = np.roll(is_last, 1)
    backward = _longest_common_extension(
        words, positions[is_first] - 1, periods[is_first], -1, unlimited[is_first]
    )
    return np.stack(
        [
            positions[is_first] - backward,
            (positions + forward + periods)[is_last],
            periods[is_last],
        ]
    )


def _find_cross_region_repeats(
    words: np.ndarray, windows: np.ndarray, regions: np.ndarray, scale: int
) -> np.ndarray:
    """Find repeats with no synchronising position, such as ``ababa ababa``, with one copy in each of two regions.

    These repeats are bounded by the regions. Any repeat that extends beyond them has a synchronising position.
    """
    starts, ends, region_periods = regions[
        :, regions[1] - regions[0] >= _min_period(scale)
    ]
    left = np.flatnonzero(
        (starts[1:] <= ends[:-1]) & (region_periods[1:] == region_periods[:-1])
    )
    periods_per_region = np.minimum(
        ends - starts + 1, _min_period(2 * scale)
    ) - _min_period(scale)
    n_periods = np.minimum(periods_per_region[left], periods_per_region[left + 1])
    left = np.repeat(left, n_periods)
    periods = concat_ranges(_min_period(scale), n_periods)
    start = np.maximum(starts[left], starts[left + 1] - periods)
    stop = np.minimum(ends[left], ends[left + 1] - periods)
    in_phase = windows[ends[left] - periods] == windows[ends[left]]
    is_maximal = (words[start - 1] != words[start - 1 + periods]) & (
        words[stop] != words[stop + periods]
    )
    return np.stack([start, stop + periods, periods])[:, in_phase & is_maximal]


def _select_runs(intervals: list[np.ndarray], min_length: int) -> np.ndarray:
    """Keep intervals long enough to be results or regions, sorted and deduplicated to their smallest period."""
    runs = np.hstack(intervals)
    runs = runs[:, runs[1] - runs[0] >= np.clip(min_length, 2 * runs[2], 3 * runs[2])]
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def find_runs(hashes: np.ndarray, bounds: np.ndarray, min_length: int) -> np.ndarray:
    """Return ``(text, start, length, period)`` columns for all runs, sorted by text, start and period.

    A run spans at least ``min_length`` words and at least twice its smallest period, and cannot be extended in
    either direction.
    """
    # Put the longest texts first so that each scale reads only a prefix. Unique sentinels separate the texts.
    order = np.argsort(-np.diff(bounds), kind="stable")
    sizes = np.diff(bounds)[order]
    separators = mix64(np.arange(len(bounds), dtype=np.uint64) << 8 | 0xFF)
    text_offsets = bounds_of(sizes + 1)
    words = np.insert(
        hashes[concat_ranges(bounds[order], sizes)], bounds_of(sizes), separators
    )

    scale, windows = _INITIAL_SCALE, chain(words[:-1], words[1:])
    runs = _select_runs(
        [
            _find_short_period_repeats(words, period)
            for period in range(1, _min_period(scale))
        ],
        min_length,
    )
    while n_texts := np.count_nonzero(sizes >= 2 * _min_period(scale)):
        windows = windows[: text_offsets[n_texts] - scale + 1]
        contexts = chain(windows[:-scale], windows[scale:])
        regions = runs[
            :,
            (3 * runs[2] <= scale)
            & (runs[1] - runs[0] >= scale)
            & (runs[0] < text_offsets[n_texts]),
        ]
        sync_positions = build_synchronising_set(windows, regions, scale)
        candidates = _extend_candidates(
            words, _find_run_candidates(sync_positions, contexts[sync_positions], scale)
        )
        runs = _select_runs(
            [
                runs,
                candidates,
                _find_cross_region_repeats(words, windows, regions, scale),
            ],
            min_length,
        )
        scale, windows = 2 * scale, contexts

    starts, ends, periods = runs[:, runs[1] - runs[0] >= min_length]
    text_indices = parent_indices_at(text_offsets, starts)
    result = np.stack(
        [
            order[text_indices],
            starts - text_offsets[text_indices] - 1,
            ends - starts,
            periods,
        ]
    )
    return result[:, np.lexsort((periods, starts, result[0]))]
