"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routegraph.llm import jaccard, prefix_tree, rival_families
from routegraph.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_texts,
)
from routegraph.llm.ragged import bounds_of
from routegraph.llm.shingles import build_shingle_order
from routegraph.llm.tasks import broadcast_model
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    lowered,
    random_text,
    split_on_whitespace,
)
from tests.support import create_df, to_sorted_tuples, rows_by_key

TINY_BLOCK_CONFIG = SimilarityConfig(block_texts=5, block_shingles=400, max_frequent=60)


def _shingles(text, width=5):
    words = split_on_whitespace(lowered(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def _links(sets, threshold=Fraction(3, 4)):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= threshold * len(a | b)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base_text = random_text(rng, 90)
    passage = random_text(rng, 60)
    edit_chain = [random_text(rng, 70)]
    long_text = random_text(rng, 30_000)
    for _ in range(14):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        long_text,
        replace_random_words(rng, long_text, 300),
        base_text.upper(),
        "ONE",
        "one two",
    ]
    texts += [replace_random_words(rng, base_text, rng.randrange(5)) for _ in range(45)]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(30)]
    # The first pair is exactly at the Jaccard threshold of 3/4; the second pair is below it.
    texts += ["a b c d e f g h", "a b c d e f g", "p q r s t u v", "p q r s t u"]
    rng.shuffle(texts)
    return [
        *enumerate(texts, 10),
        (10, texts[0]),
        (11, "other"),
        (None, base_text),
        (None, "alone"),
        (1, None),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 10), Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
    st.sampled_from([1, 25, 1000]),
)
def test_prefix_tree_pairs_match_brute_force(sets, threshold, max_cells):
    elements = np.concatenate(list(map(sorted, sets)))
    bounds = bounds_of(list(map(len, sets)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "_MAX_CELLS", max_cells)
        pairs = prefix_tree.find_similar_pairs(elements, bounds, threshold)
        cross_pairs = prefix_tree.find_similar_pairs(
            elements, bounds, threshold, n_left=len(sets) // 2
        )
    assert sorted(cross_pairs.tolist()) == sorted(
        pair for pair in pairs.tolist() if pair[0] < len(sets) // 2 <= pair[1]
    )
    assert sorted(map(tuple, pairs.tolist())) == _links(sets, threshold)
    reachable = brute_force.all_distances(
        [edge for i, j, _ in pairs.tolist() for edge in ((i, j, 1), (j, i, 1))]
    )
    expected = [min(reachable.get(index, [index])) for index in range(len(sets))]
    assert prefix_tree.label_connected_components(len(sets), pairs).tolist() == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), TINY_BLOCK_CONFIG],
    ids=["whole groups", "split groups"],
)
def test_components_match_brute_force(spark, rows, similarity):
    sets = [_shingles(text) for _, text in rows]
    reachable = brute_force.all_distances(
        [edge for i, j, _ in _links(sets) for edge in ((i, j, 1), (j, i, 1))]
    )
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        ids = [rows[other][0] for other in reachable.get(index, [index])]
        expected.append(
            (doc_id, len(sets[index]), min(set(ids) - {None}, default=None), len(ids))
        )
    assert to_sorted_tuples(
        find_near_duplicate_components(create_docs_df(spark, rows), similarity)
    ) == to_sorted_tuples(expected)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, rows):
    texts = sorted({text for _, text in rows if text})
    similarity = SimilarityConfig(
        width=3, threshold=0.6, block_texts=16, max_frequent=0
    )
    pairs, members = find_similar_texts(
        create_docs_df(spark, [*enumerate(texts)] * 2), similarity
    )
    id_by_digest = {row.digest: row.doc_id for row in members.collect()}
    sets = [_shingles(text, 3) for text in texts]
    actual = [
        (*sorted((id_by_digest[left], id_by_digest[right])), score)
        for left, right, score in pairs.collect()
    ]
    assert sorted(actual) == [
        (i, j, n / len(sets[i] | sets[j])) for i, j, n in _links(sets, Fraction(3, 5))
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_join(spark, monkeypatch):
    rng = random.Random(5)
    tile_sizes = Counter()
    original_join = jaccard._CandidateGroups.join
    base_text = random_text(rng, 200)

    def join_spy(groups, tiled, *args):
        tile_sizes.update(map(tuple, tiled.select("group", "low", "high").collect()))
        return original_join(groups, tiled, *args)

    monkeypatch.setattr(jaccard._CandidateGroups, "join", join_spy)
    docs = create_docs_df(
        spark,
        [(doc_id, replace_random_words(rng, base_text, 2)) for doc_id in range(2000)],
    )
    components = find_near_duplicate_components(docs, SimilarityConfig(block_texts=50))
    assert to_sorted_tuples(
        components.select("component_id", "component_size").distinct()
    ) == [(0, 2000)]
    assert max(tile_sizes.values()) < 100 and tile_sizes.total() < 4 * 2000


def _capture_tile_assignments(spark, monkeypatch):
    """Return the cross-block tile assignments for three disconnected clusters that share a template."""
    rng = random.Random(7)
    assignments = []
    original_join = jaccard._CandidateGroups.join
    template = random_text(rng, 200)
    base_texts = [f"{template} {random_text(rng, 45)}" for _ in range(3)]
    rows = list(
        enumerate(
            replace_random_words(rng, base_texts[cluster], 1)
            for cluster in [0] * 900 + [1] * 700 + [2] * 120
        )
    )

    def join_spy(groups, tiled, *args):
        cross_block = tiled.filter("low != high").join(
            groups.rows.select("key", "doc_id"), "key"
        )
        assignments.extend(
            cross_block.select("group", "low", "high", "block", "doc_id").collect()
        )
        return original_join(groups, tiled, *args)

    monkeypatch.setattr(jaccard._CandidateGroups, "join", join_spy)
    components = find_near_duplicate_components(
        create_docs_df(spark, rows), SimilarityConfig(block_texts=100)
    )
    assert rows_by_key(
        components.select("component_id", "component_size").distinct()
    ) == {0: 900, 900: 700, 1600: 120}
    return assignments


def test_clusters_within_a_group_avoid_all_pairs_self_join(spark, monkeypatch):
    # Disable pruning of competing clusters so that they are assigned to shared tiles.
    monkeypatch.setattr(rival_families, "MIN_RIVAL_BLOCKS", 1000)
    assignments = _capture_tile_assignments(spark, monkeypatch)
    cluster_blocks = {
        (*tile, (doc_id >= 900) + (doc_id >= 1600), block)
        for *tile, block, doc_id in assignments
    }
    assert set(Counter(entry[:-1] for entry in cluster_blocks).values()) == {1}


def test_clusters_sharing_only_a_template_skip_cross_block_joins(spark, monkeypatch):
    assert not _capture_tile_assignments(spark, monkeypatch)


def test_bridge_candidates_include_both_endpoints_of_every_cross_cluster_pair(spark):
    rng = random.Random(8)
    texts = [
        (group, rng.choice("xyz"), random_text(rng, rng.randrange(4)))
        for group in range(30)
        for _ in range(5)
    ]
    rows = [
        (group, cluster, key, f"a b c d e f {suffix}")
        for key, (group, cluster, suffix) in enumerate(texts)
    ]
    sets = [_shingles(text, 1) for *_, text in rows]
    schema = "group bigint, family string, key bigint, text string, n_shingles bigint, n_own bigint"
    members = create_df(
        spark, [(*row, len(shingles), 2) for row, shingles in zip(rows, sets)], schema
    )
    order = broadcast_model(spark, build_shingle_order(members, 1))
    candidates = rival_families.find_bridge_candidates(
        members.drop("text"), members.select("key", "text"), order, Fraction(3, 4)
    )
    endpoints = {
        endpoint
        for i, j, _ in _links(sets)
        if rows[i][0] == rows[j][0] and rows[i][1] != rows[j][1]
        for endpoint in (i, j)
    }
    assert (
        set()
        < endpoints
        <= {row.key for row in candidates.collect()}
        < set(range(len(rows)))
    )


def test_single_similar_pair_merges_competing_clusters(spark):
    rng = random.Random(9)
    template = random_text(rng, 200)
    suffixes = [random_text(rng, 32) for _ in range(3)]
    texts = [
        f"{template} {suffix} {random_text(rng, 4)}"
        for suffix in suffixes
        for _ in range(100)
    ]
    # The first two texts form the only similar pair across clusters; the last belongs to no cluster.
    texts += [
        f"{template} {suffixes[0]}",
        f"{template} {suffixes[1]}",
        f"{template} {random_text(rng, 45)}",
    ]
    components = find_near_duplicate_components(
        create_docs_df(spark, list(enumerate(texts))), SimilarityConfig(block_texts=12)
    )
    assert rows_by_key(
        components.select("component_id", "component_size").distinct()
    ) == {0: 202, 200: 100, 302: 1}


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(random.Random(0), 80)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, None),
        (8, ""),
        (5, "own"),
    ]
    docs = create_docs_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == to_sorted_tuples(
        [rows[1], *rows[4:]]
    )


def test_incidental_shingle_matches_do_not_inflate_candidate_groups(spark):
    rng = random.Random(6)
    phrases = [random_text(random.Random(seed), 5) for seed in range(60)]
    base_texts = [
        " ".join([random_text(rng, 900), *rng.sample(phrases, 15)]) for _ in range(40)
    ]
    docs = create_docs_df(
        spark,
        list(enumerate(replace_random_words(rng, text, 1) for text in base_texts * 2)),
    )
    with jaccard._CandidateGroups(docs, SimilarityConfig(max_frequent=0)) as groups:
        assert groups.members.count() == 80
