"""Test piecewise fingerprints for robustness to edits, and their edit distance against dynamic programming."""

import random
import string
from itertools import groupby
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routegraph.llm.fingerprints import (
    MAX_PIECES,
    edit_distance,
    fingerprint,
    compute_fingerprint,
    likeness,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    random_text,
)
from tests.support import create_df, to_sorted_tuples

SIGNATURES = st.text("abc", max_size=70)


def _fingerprint_similarity(left: str, right: str) -> float:
    return likeness(fingerprint(left.encode()), fingerprint(right.encode()))


def _reference_chunks(data: bytes, block_size: int) -> list[bytes]:
    """Split ``data`` wherever the hash of the last seven bytes falls in the lowest ``1 / block_size`` of its range."""
    chunks = [bytearray()]
    window = bytes(7)
    multiplier = 0x9E3779B97F4A7C15
    for byte in data:
        chunks[-1].append(byte)
        window = window[1:] + bytes([byte])
        mixed = int.from_bytes(window, "little") * multiplier % 2**64
        if (mixed ^ mixed >> 32) * multiplier % 2**64 >> 32 < 2**32 // block_size:
            chunks.append(bytearray())
    return chunks


def _reference_fingerprint(data: bytes) -> str:
    alphabet, block_size = (
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
        3,
    )

    def build_signature(block_size):
        chars = (
            alphabet[crc32(chunk, block_size) % 64]
            for chunk in _reference_chunks(data, block_size)
            if chunk
        )
        return "".join("".join(run)[:3] for _, run in groupby(chars))

    while 64 * block_size < len(data):
        block_size *= 2
    while block_size > 3 and len(_reference_chunks(data, block_size)) <= 32:
        block_size //= 2
    while (
        max(len(build_signature(block_size)), len(build_signature(2 * block_size))) > 64
    ):
        block_size *= 2
    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )


def test_fingerprint_matches_reference_implementation():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "ab " * 900,
        *(random_text(rng, int(1.2**power)) for power in range(40)),
    ]
    for data in (text.encode() for text in [*texts, f"{texts[15] * 90} {texts[-5]}"]):
        assert fingerprint(data) == _reference_fingerprint(data)


@settings(deadline=None, database=None, max_examples=300)
@given(SIGNATURES, SIGNATURES)
def test_edit_distance_matches_dynamic_programming(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                previous_row[j]
                if left_char == right_char
                else 1 + min(previous_row[j + 1], row[j])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("n_words", [60, 500, 200_000])
def test_similarity_is_high_for_edited_texts_and_zero_for_unrelated_texts(n_words):
    rng = random.Random(n_words)
    text = random_text(rng, n_words, 10**6)
    insertion = random_text(rng, n_words // 8, 10**6)
    middle = len(text) // 2
    for variant in (
        f"{insertion} {text}",
        f"{text} {insertion}",
        text[:middle] + insertion + text[middle:],
    ):
        assert (
            0.75
            < _fingerprint_similarity(text, variant)
            == _fingerprint_similarity(variant, text)
            < 1
        )
    assert _fingerprint_similarity(
        text, replace_random_words(rng, text, 2)
    ) > _fingerprint_similarity(text, replace_random_words(rng, text, 25))
    assert _fingerprint_similarity(text, random_text(rng, n_words, 10**6)) == 0
    assert (
        MAX_PIECES // 2 <= len(fingerprint(text.encode()).split(":")[1]) <= MAX_PIECES
    )


def test_repetitive_prefix_does_not_dominate_similarity():
    # The repeated lines are synthetic boilerplate.
    for seed in range(100):
        rng = random.Random(seed)
        prefix, other_prefix = (
            f"{random_text(rng, 3, 10**6)}\n" * 100 for _ in range(2)
        )
        body, other_body = (random_text(rng, 900, 10**6) for _ in range(2))
        same_body_similarity = _fingerprint_similarity(
            prefix + body, other_prefix + body
        )
        assert (
            same_body_similarity > 0.6
            and same_body_similarity
            > _fingerprint_similarity(prefix + body, prefix + other_body)
        ), seed


def test_signatures_are_compared_at_common_block_size():
    assert likeness("12:ABCDEFGH:wxyz", "24:wxyzzzzzz:Q") == pytest.approx(0.8)
    assert likeness("12:ABCDEFGH:wxyz", "24:ABCDEFGH:wxyz") == 0
    assert likeness("12:ABCDEFGH:wxyz", "48:wxyz:ABCDEFGH") == 0


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "ab " * 400_000)]
    docs = create_docs_df(spark, rows)
    fingerprinted = docs.withColumn("digest", compute_fingerprint("text"))
    assert to_sorted_tuples(
        fingerprinted.select(
            "doc_id", "digest", fingerprint_similarity("digest", "digest")
        )
    ) == to_sorted_tuples(
        (doc_id, fingerprint(text.encode()) if text else "3::", 1.0)
        for doc_id, text in rows
    )
    assert docs.limit(0).select(compute_fingerprint("text")).isEmpty()
    pairs = create_df(
        spark, [(None, "3::"), ("3::", "no fingerprint")], "left string, right string"
    )
    assert to_sorted_tuples(pairs.select(fingerprint_similarity("left", "right"))) == [
        (None,),
        (None,),
    ]
