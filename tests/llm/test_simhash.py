"""Tests for SimHash fingerprints and their connected components against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from routegraph.llm import multi_index
from routegraph.llm.multi_index import hamming_ball, plan_segments, find_spanning_links
from routegraph.llm.simhash import (
    add_simhash,
    drop_simhash_duplicates,
    find_fingerprint_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    replace_random_words,
    lowered,
    random_text,
    split_on_whitespace,
)
from tests.support import create_df, to_sorted_tuples

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def _to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def plain_simhash(text):
    words = split_on_whitespace(lowered(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(rows, max_distance=4):
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each row, in input order."""
    unvisited, component_stats = {fingerprint for _, fingerprint in rows}, {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members += neighbours
        ids = [doc_id for doc_id, fingerprint in rows if fingerprint in members]
        component_stats |= dict.fromkeys(
            members, (min(set(ids) - {None}, default=None), len(ids))
        )
    return [(*row, *component_stats[row[1]]) for row in rows]


def _flip_random_bits(rng, fingerprint, n_bits):
    return _to_signed_int64(
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\t\nWords",
        "a b c d",
        "a b c d e",
        "a " * 50,
        random_text(random.Random(0), 120_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    fingerprints_df = add_simhash(
        create_docs_df(spark, rows).withColumn("fingerprint", lit("theirs"))
    )
    expected = [(doc_id, plain_simhash(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        fingerprints_df.select("doc_id", "fingerprint")
    ) == to_sorted_tuples(expected)
    assert (
        fingerprints_df.filter(col("fingerprint") == xxhash64(lit("two words"))).count()
        == 1
    )
    assert add_simhash(create_docs_df(spark, [(1, None)])).first().fingerprint == 0


@pytest.mark.parametrize(
    ("n_segments", "max_distance"), list(product((2, 3, 5), (0, 3, 4, 7)))
)
def test_segment_radii_cover_max_distance(n_segments, max_distance):
    assert (
        sum(segment.radius + 1 for segment in plan_segments(n_segments, max_distance))
        == max_distance + 1
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "page_size"),
    [(4, 2, 16_384), (4, 2, 40), (6, 3, 100)],
)
def test_components_match_brute_force(
    spark, monkeypatch, max_distance, n_segments, page_size
):
    monkeypatch.setattr(multi_index, "_MAX_CELLS", 2000)
    rng, fingerprints = random.Random(max_distance), [0, 15, -1, -(2**63)]
    for _ in range(120):
        fingerprints.append(_to_signed_int64(rng.getrandbits(64)))
        for _ in range(4):
            fingerprints.append(
                _flip_random_bits(
                    rng, fingerprints[-1], max_distance + (rng.random() < 0.3)
                )
            )
    fingerprints += [
        _flip_random_bits(rng, fingerprints[-1], rng.randrange(6)) for _ in range(400)
    ]
    rows = [
        *enumerate(fingerprints),
        (3, fingerprints[3]),
        (None, 1),
        (None, 0x5555_5555_5555_5555),
    ]
    result_df = find_fingerprint_components(
        create_docs_df(spark, rows, FINGERPRINT_SCHEMA),
        max_distance,
        n_segments,
        page_size,
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_components(rows, max_distance)
    )


def test_near_duplicate_cluster_has_bounded_link_count(spark):
    cluster_df = create_df(
        spark,
        [(_to_signed_int64(bits),) for bits in hamming_ball(64, 2)],
        "fingerprint bigint",
    )
    assert (
        cluster_df.count() - 1
        <= find_spanning_links(cluster_df, 4, page_size=500).count()
        < 15 * cluster_df.count()
    )


@pytest.mark.parametrize("n_pages", [1, 2])
def test_skips_fetching_matches_within_connected_component(monkeypatch, n_pages):
    rng = np.random.default_rng(0)
    fetch_sizes = []
    original_fetch = multi_index._fetch
    cluster = (np.arange(64)[:, None] << 32 | np.arange(128)).ravel()
    # These share the cluster's buckets. The first two match only each other; the last matches one cluster member.
    outliers = np.array([0xFF << 48, 0x1FF << 48, 0xF << 40])
    pages = np.array_split(rng.permutation(cluster[1:]), n_pages)
    probe_page = np.append(pages[0], [0, outliers[0]])
    index_page = np.append(pages[-1], outliers[1:])

    def fetch_spy(*args):
        n_processed, pairs = original_fetch(*args)
        fetch_sizes.append(len(pairs))
        return n_processed, pairs

    monkeypatch.setattr(multi_index, "_fetch", fetch_spy)
    links = multi_index._link_page_pair(
        probe_page, index_page, plan_segments(2, 4)[0], 4
    ).to_pydict()
    expected = dict.fromkeys([*cluster[1:], outliers[2]], 0) | {
        outliers[1]: outliers[0]
    }
    assert dict(zip(links["src"], links["dst"])) == expected
    n_matches = len(probe_page) * len(index_page) * len(hamming_ball(7, 2)) // 128
    assert sum(fetch_sizes) < n_matches / 8


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    text = random_text(rng, 3000)
    other_text = random_text(rng, 3000)
    expected = [(2, text), (5, other_text), (7, None), (None, "has no id")]
    duplicates = [
        (3, replace_random_words(rng, text, 1)),
        (None, text.upper()),
        (5, other_text),
        (8, " "),
        (None, "has no id"),
    ]
    docs = create_docs_df(spark, duplicates + expected)
    deduped_df = drop_simhash_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_sorted_tuples(
        deduped_df.drop(*CONFLICTING_COLUMN_NAMES)
    ) == to_sorted_tuples(expected)
    assert drop_simhash_duplicates(docs.limit(0)).isEmpty()
