"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.llm.ragged import (
    bounds_of,
    from_binaries,
    concat_ranges,
    to_binaries,
    to_lists,
)

# Alphabets are lookup tables that map word bytes to 1. Both include all non-ASCII characters.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
# Mask n sets all but the first n of eight bytes to 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 256**n for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def chain(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next word's hash to get the hash of the extended sequence."""
    return mix64(sequences * _GOLDEN_GAMMA + words)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with words indexed consecutively across the batch.

    Attributes:
        data: the concatenated bytes of the texts, each padded with trailing spaces.
        text_starts: the start offset of each text in ``data``.
        edges: the interleaved start and end offsets of each word in ``data``.
        bounds: word offsets per text; text i contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_WHITESPACE, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize each text into maximal runs of ``alphabet`` bytes, lowercasing A-Z if ``lower`` is set."""
        # Eight spaces separate the texts and make an 8-byte read safe at any offset within a word.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" " * 8, null_handling="replace"
        )
        data, offsets = from_binaries(padded)
        raw = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(b"\0" + raw.translate(alphabet), np.bool_)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        return cls(
            np.frombuffer(raw, np.uint8),
            offsets[:-1],
            edges,
            np.searchsorted(edges, offsets) // 2,
        )

    def spelling(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        if not len(indices):
            return pa.array([], pa.large_binary())
        return to_binaries(self.data, self.edges).take(2 * indices)

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return one space-separated string for each list of word indices delimited by ``bounds``."""
        return pc.binary_join(
            to_lists(self.spelling(indices).cast(pa.binary()), bounds), b" "
        ).view(pa.string())

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``n_bytes`` (at most 8) and hashes of their ``n_bytes`` prefixes."""
        indices = np.flatnonzero(self.edges[1::2] - self.edges[::2] > n_bytes)
        return indices, ~mix64(self._eight_bytes(self.edges[2 * indices], n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - starts
        hashes = mix64(self._eight_bytes(starts, lengths))

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = concat_ranges(1, n_extra_chunks) << 3
        chunk_hashes = mix64(
            self._eight_bytes(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunk_hashes + chunk_offsets.view(np.uint64)),
            bounds_of(n_extra_chunks)[:-1],
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        windows = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)
        return windows[starts] | _PADDING_MASKS.take(lengths, mode="clip")
