"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH), which tolerates edits.

J. Kornblum, "Identifying Almost Identical Files Using Context Triggered Piecewise Hashing", 2006.

A rolling hash over the last seven bytes determines piece boundaries, so an edit only changes the pieces
it touches. Each piece contributes one character to a signature. Fingerprints have the format
``size:fine:coarse``, with signatures at the block size and at twice that size. Pieces are hashed with
CRC-32, so these fingerprints are not compatible with those of other tools.
"""

from __future__ import annotations

import re
import string
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_PIECES = 64
# Unrelated signatures share single characters by chance, so require a common substring of this length.
MIN_COMMON_RUN = 3

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_LONG_RUN_PATTERN = re.compile(r"(.)\1{3,}")
_FINGERPRINT_PATTERN = re.compile(r"([0-9]{1,18}):([^:]*):([^:]*)")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _compute_rolling_hashes(data: bytes) -> np.ndarray:
    """Return a 32-bit hash of the window ending at each byte."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=1) >> (
        64 - 8 * WINDOW_BYTES
    )
    windows *= _HASH_MULTIPLIER
    windows ^= windows >> 32
    windows *= _HASH_MULTIPLIER
    return (windows >> 32).astype(np.uint32)


def _find_piece_boundaries(hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return piece end offsets, one per ``block_size`` bytes on average and a subset of those at half the size."""
    return np.flatnonzero(hashes < 2**32 // block_size) + 1


def _compute_signature(data: bytes, ends: np.ndarray, block_size: int) -> str:
    """Hash each piece to one character, truncating long runs of a character as the comparison does."""
    offsets = [0, *ends.tolist(), len(data)]
    signature = "".join(
        [
            _BASE64_ALPHABET[crc32(data[a:b], block_size) & 63]
            for a, b in pairwise(offsets)
            if a < b
        ]
    )
    return _LONG_RUN_PATTERN.sub(r"\1\1\1", signature)


def fingerprint(data: bytes) -> str:
    """Return the fingerprint of ``data``.

    The block size is estimated from the input length, then halved while there are too few pieces and
    doubled while there are too many.
    """
    hashes = _compute_rolling_hashes(data)
    block_size = MIN_BLOCK_SIZE
    while block_size * MAX_PIECES < len(data):
        block_size *= 2
    fine_ends = _find_piece_boundaries(hashes, block_size)
    coarse_ends = _find_piece_boundaries(hashes, 2 * block_size)
    while block_size > MIN_BLOCK_SIZE and len(fine_ends) < MAX_PIECES // 2:
        block_size //= 2
        fine_ends, coarse_ends = _find_piece_boundaries(hashes, block_size), fine_ends
    signatures = _compute_signature(data, fine_ends, block_size), _compute_signature(
        data, coarse_ends, 2 * block_size
    )
    while max(map(len, signatures)) > MAX_PIECES:
        block_size *= 2
        signatures = signatures[1], _compute_signature(
            data, _find_piece_boundaries(hashes, 2 * block_size), 2 * block_size
        )
    return f"{block_size}:{':'.join(signatures)}"


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance between two strings, using bit-parallel LCS."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _signature_similarity(left: str, right: str) -> float:
    left, right = (
        _LONG_RUN_PATTERN.sub(r"\1\1\1", signature) for signature in (left, right)
    )
    if not any(
        left[i : i + MIN_COMMON_RUN] in right
        for i in range(len(left) - MIN_COMMON_RUN + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def _parse_signatures(value: str | None) -> dict[int, str]:
    match = _FINGERPRINT_PATTERN.fullmatch(value or "")
    return {int(match[1]): match[2], 2 * int(match[1]): match[3]} if match else {}


def likeness(left: str | None, right: str | None) -> float | None:
    """Return the similarity of two fingerprints from 0 (unrelated) to 1 (equal), or None if either is invalid."""
    left_signatures = _parse_signatures(left)
    right_signatures = _parse_signatures(right)
    if not left_signatures or not right_signatures:
        return None
    if left == right:
        return 1.0
    common_sizes = left_signatures.keys() & right_signatures.keys()
    return max(
        (
            _signature_similarity(left_signatures[size], right_signatures[size])
            for size in common_sizes
        ),
        default=0.0,
    )


def compute_fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the UTF-8 bytes of a text column, without a shuffle.

    The result depends on the full text and on no other column, so duplicate rows and identical texts get
    the same fingerprint. Null or empty text yields ``3::``.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(data.as_py() or b"") for data in texts.cast(pa.binary())),
            pa.string(),
        )

    return arrow_udf(fingerprint_batch, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the similarity of two fingerprint columns, from 0 to 1.

    Signatures are compared at their common block sizes; if there are none, the similarity is 0. The
    result is null if either value is null or not a valid fingerprint.
    """

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness, left_batch.to_pylist(), right_batch.to_pylist()), pa.float64()
        )

    return arrow_udf(compare_batch, "double")(left, right)
