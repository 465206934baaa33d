"""Tests for ranked retrieval against brute-force scoring of all pairs."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from routegraph.llm import retrieval
from routegraph.llm.dual_tree import DualTreeSearch, VectorTree, SparseVectors
from routegraph.llm.ragged import bounds_of
from routegraph.llm.retrieval import rank_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, lowered, random_text
from tests.support import to_sorted_tuples

ITEM_SCHEMA = "item_id string, text string"


def _extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def _reference_ranking(rows, items, k):
    docs = [
        (doc_id, Counter(_extract_terms(text)))
        for doc_id, text in rows
        if _extract_terms(text)
    ]
    doc_freq = Counter(term for _, tf in docs for term in tf)
    n_terms = sum(tf.total() for _, tf in docs)
    for item_id, text in set(items):
        idf_weights = [
            (term, floor(1000 * log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))))
            for term in _extract_terms(text)
        ]
        scored = []
        for doc_id, tf in docs:
            norm = 25 + 75 * tf.total() * len(docs) // n_terms
            score = sum(
                w * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
                for term, w in idf_weights
            )
            scored.append((doc_id, score))
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        )


def _tree(matrix):
    return VectorTree(
        SparseVectors(
            matrix.nonzero()[1], matrix[matrix > 0], bounds_of((matrix > 0).sum(axis=1))
        )
    )


def _search(items, docs, k):
    search = DualTreeSearch(
        _tree(items), np.zeros((len(items), k), np.int64), items.shape[1]
    )
    actual = sorted(zip(*(column.tolist() for column in search.search(_tree(docs)))))
    scores = items @ docs.T
    top_k = np.argsort(-scores, kind="stable")[:, :k]
    assert actual == [
        (i, j, scores[i, j])
        for i, row in enumerate(top_k)
        for j in sorted(row)
        if scores[i, j]
    ]
    return search.n_scored / scores.size


@pytest.mark.parametrize(
    ("n_items", "n_docs"), [(1, 1), (1, 300), (300, 3), (17, 65), (70, 1000)]
)
def test_search_finds_top_k_inner_products_and_breaks_ties_by_index(n_items, n_docs):
    rng = np.random.default_rng(n_docs)
    items, docs = (
        rng.integers(1, 3, (n, 30)) * (rng.random((n, 30)) < 0.1)
        for n in (n_items, n_docs)
    )
    _search(items, docs, k=5)


def test_search_prunes_batches_of_unrelated_pairs():
    rng = np.random.default_rng(0)

    def make_clustered_vectors(n):
        cluster_mask = np.arange(400) % 10 == rng.integers(0, 10, (n, 1))
        return rng.integers(1, 100, (n, 400)) * (
            cluster_mask & (rng.random((n, 400)) < 0.6)
        )

    assert (
        _search(make_clustered_vectors(100), make_clustered_vectors(4000), k=10) < 0.15
    )


@pytest.mark.parametrize(("k", "max_block_bytes"), [(10, 1 << 20), (3, 1500)])
def test_ranking_matches_brute_force_on_edge_cases(
    spark, monkeypatch, k, max_block_bytes
):
    monkeypatch.setattr(retrieval, "_TREE_BYTES", 4000)
    rng = random.Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, rng.randrange(1, 80), 150, rng.choice("uvw"))
            for _ in range(400)
        ),
    ]
    duplicates = [
        (doc_id, "A much-copied text")
        for doc_id in (*range(1200, 1000, -1), 1001, None)
    ]
    rows = [
        *enumerate(texts),
        *duplicates,
        (None, "only without id"),
        (-1, f"{random_text(rng, 150_000)} needle"),
    ]
    items = [(f"q{i}", random_text(rng, 12, 150, rng.choice("uvw"))) for i in range(20)]
    items += [(f"odd{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    items += [
        ("copies", "COPIED copied"),
        (None, "only needle"),
        ("q0", "one"),
        items[1],
        ("unknown", "nowhere"),
    ]
    input_dfs = create_docs_df(spark, rows), create_docs_df(spark, items, ITEM_SCHEMA)
    ranked_df = rank_documents(*input_dfs, k, max_block_bytes=max_block_bytes)
    assert to_sorted_tuples(ranked_df) == to_sorted_tuples(
        _reference_ranking(rows, items, k)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [("q", "a")]),
        ([(1, "a")], []),
        ([(1, None)], [("q", "a")]),
        ([(1, "a")], [("q", "?")]),
    ],
)
def test_inputs_without_terms_return_no_matches(spark, rows, items):
    assert rank_documents(
        create_docs_df(spark, rows), create_docs_df(spark, items, ITEM_SCHEMA)
    ).isEmpty()
