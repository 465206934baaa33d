"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from routegraph.llm.ragged import (
    bounds_of,
    concat_ranges,
    segment_sums,
    to_binaries,
    to_lists,
)

# A codeword must fit in a 32-bit read starting at the byte that contains its first bit.
MAX_CODE_BITS = 24


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``; symbols that never occur get length 0.

    Uses the package-merge algorithm (L. Larmore and D. Hirschberg, 1990). When two symbols have
    equal counts, the lower-numbered one never gets the shorter code.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"Cannot give {len(used_symbols)} symbols codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaf_weights = counts[used_symbols]
    leaf_masks = []
    weights = leaf_weights[:0]
    for _ in range(max_bits):
        merged = np.append(leaf_weights, weights[:-1:2] + weights[1::2])
        sort_idx = np.argsort(merged, kind="stable")
        weights = merged[sort_idx]
        leaf_masks.append(sort_idx < len(leaf_weights))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A prefix code with codewords ordered by length and then by symbol, written most significant bit first."""

    lengths: np.ndarray

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``_width``-bit pattern to the symbol whose codeword is its prefix."""
        symbols = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return np.repeat(
            symbols.astype("<u4"),
            1 << (self._width - self.lengths[symbols].astype(int)),
        )

    @cached_property
    def _words(self) -> np.ndarray:
        """Each symbol's codeword, left-aligned in 64 bits."""
        symbols, first_idx = np.unique(self._table, return_index=True)
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[symbols] = first_idx.astype(np.uint64) << (64 - self._width)
        return codewords

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray, stride: int
    ) -> tuple[pa.Array, pa.Array]:
        """Encode non-empty symbol sequences, returning their bytes and the bit offset of every ``stride``-th symbol."""
        symbols = symbols.astype(np.intp)
        widths = self.lengths.take(symbols)
        widths[bounds[1:] - 1] += (-segment_sums(widths, bounds) % 8).astype(np.uint8)
        offsets = bounds_of(widths)
        # Codewords are shorter than 32 bits, so at least one starts in each 32-bit word and may spill into the next.
        offsets_in_word = offsets[:-1].astype(np.uint8) & 31
        shifted_codes = self._words.take(symbols) >> offsets_in_word
        last_in_word_idx = np.append(
            np.flatnonzero(offsets_in_word[1:] < offsets_in_word[:-1]), len(symbols) - 1
        )
        word_pairs = np.diff(
            np.cumsum(shifted_codes)[last_in_word_idx], prepend=np.uint64(0)
        )
        stream = np.append(word_pairs >> 32, np.uint64(0))
        stream[1:] |= word_pairs & 0xFFFFFFFF

        n_checkpoints = -(-np.diff(bounds) // stride)
        starts = np.repeat(bounds[:-1], n_checkpoints)
        checkpoints = (
            offsets[starts + stride * concat_ranges(0, n_checkpoints)] - offsets[starts]
        )
        payloads = to_binaries(
            stream.astype(">u4").view(np.uint8), offsets[bounds] >> 3
        )
        return payloads, to_lists(checkpoints, bounds_of(n_checkpoints))

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, stride: int
    ) -> np.ndarray:
        """Decode ``stride`` symbols from each bit offset in ``checkpoints``, vectorized across checkpoints."""
        padded = payload + bytes(3 * stride + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        symbols = np.empty((stride, len(checkpoints)), "<u4")
        offsets = checkpoints.astype(np.int64)
        for row in symbols:
            lookahead = windows.take(offsets >> 3) << (offsets & 7).astype(np.uint32)
            row[:] = self._table.take(lookahead >> (32 - self._width))
            offsets += self.lengths.take(row)
        return symbols.T.ravel()
