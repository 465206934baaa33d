"""Wu-Manber multi-pattern search, operating on words instead of characters.

S. Wu and U. Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow.compute as pc

from routegraph.llm.ragged import parent_indices_at, concat_ranges
from routegraph.llm.words import TokenizedTexts, chain

BLOCK_WORDS = 3
# Number of words scanned by each cursor; all cursors advance in lockstep.
_STRETCH_WORDS = 128
_SLOTS_PER_BLOCK = 16
_MAX_SLOTS = 1 << 25


def _block_hashes(hashes: np.ndarray, firsts: np.ndarray, n_words: int) -> np.ndarray:
    return reduce(chain, (hashes[firsts + offset] for offset in range(n_words)))


def _word_spans_equal(
    left: TokenizedTexts,
    left_starts: np.ndarray,
    right: TokenizedTexts,
    right_starts: np.ndarray,
    n_words: int,
) -> np.ndarray:
    """Return whether the spans of ``n_words`` words at each pair of start indices are byte-for-byte equal."""
    offsets = np.arange(n_words)
    equal = pc.equal(
        left.spelling(np.add.outer(left_starts, offsets).ravel()),
        right.spelling(np.add.outer(right_starts, offsets).ravel()),
    )
    return equal.to_numpy(zero_copy_only=False).reshape(-1, n_words).all(axis=1)


class PatternSet:
    """A set of equal-length patterns, so that short patterns cannot limit the shift distance of longer ones.

    Args:
        words: the tokenized source texts of the patterns.
        firsts: the index of each pattern's first word; identical patterns are deduplicated.
        length: the number of words per pattern.
    """

    def __init__(self, words: TokenizedTexts, firsts: np.ndarray, length: int) -> None:
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self._words = words
        hashes = words.hashes()

        n_blocks = length - self._block + 1
        n_slots = min(1 << (_SLOTS_PER_BLOCK * len(hashes)).bit_length(), _MAX_SLOTS)
        self._shifts = np.full(n_slots, min(n_blocks, 255), np.uint8)
        for offset in range(n_blocks):
            slots = _block_hashes(hashes, firsts + offset, self._block) & np.uint64(
                n_slots - 1
            )
            self._shifts[slots] = min(n_blocks - 1 - offset, 255)

        keys = self._bucket_keys(hashes, firsts)
        order = np.argsort(keys, kind="stable")
        keys, firsts = keys[order], firsts[order]
        is_new = np.append(True, keys[1:] != keys[:-1])
        collisions = np.flatnonzero(~is_new)
        is_new[collisions] = ~_word_spans_equal(
            words, firsts[collisions], words, firsts[collisions - 1], length
        )
        self._keys = keys[is_new]
        self._firsts = firsts[is_new].astype(np.int32)
        self._sources = parent_indices_at(words.bounds, firsts).astype(np.int32)
        self._source_bounds = np.append(np.flatnonzero(is_new), len(firsts)).astype(
            np.int32
        )

    def _bucket_keys(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Build keys in which the last block's hash selects the bucket and the prefix hash sorts within it."""
        prefix_length = self.length - self._block
        suffix_hashes = _block_hashes(hashes, firsts + prefix_length, self._block)
        return (suffix_hashes << 32) | (
            _block_hashes(hashes, firsts, max(prefix_length, 1)) >> 32
        )

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start indices of candidate matches, the positions the shift table cannot skip."""
        n_positions = len(hashes) - self.length + 1
        prefix_length = self.length - self._block
        cursors = np.arange(0, n_positions, _STRETCH_WORDS)
        ends = np.minimum(cursors + _STRETCH_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            slots = _block_hashes(
                hashes, cursors + prefix_length, self._block
            ) & np.uint64(len(self._shifts) - 1)
            shifts = self._shifts[slots]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def find(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and pattern id of every match that lies within a single text."""
        candidates = self._stops(hashes)
        candidates = candidates[
            candidates + self.length
            <= words.bounds[parent_indices_at(words.bounds, candidates) + 1]
        ]
        keys = self._bucket_keys(hashes, candidates)
        lower_bounds = np.searchsorted(self._keys, keys)
        n_key_matches = np.searchsorted(self._keys, keys, "right") - lower_bounds
        positions = np.repeat(candidates, n_key_matches)
        pattern_ids = concat_ranges(lower_bounds, n_key_matches)
        is_match = _word_spans_equal(
            words, positions, self._words, self._firsts[pattern_ids], self.length
        )
        return positions[is_match], pattern_ids[is_match]

    def sources(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened source text indices of the given patterns and the source count per pattern."""
        starts = self._source_bounds[pattern_ids]
        counts = self._source_bounds[pattern_ids + 1] - starts
        return self._sources[concat_ranges(starts, counts)], counts
