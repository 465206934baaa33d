"""Find all pairs of similar sets within one bounded tile by traversing a prefix tree of the sets.

Elements are ordered most frequent first, so near-duplicates share long paths. All query sets traverse the
tree together. A query's overlap with a path is computed once for the whole subtree below it, and the query
is pruned as soon as its remaining elements cannot reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from routegraph.llm.ragged import bounds_of, segment_sums

# Size limit for the element-by-query membership matrix.
_MAX_CELLS = 1 << 22


@dataclass
class _TrieNode:
    """A trie node: ``edge`` holds the elements leading to it, and ``ending`` the ids of the sets that end here.

    Over all sets in the subtree, ``longest_rest`` is the maximum number of elements after the edge,
    ``least_size`` is the minimum set size, and ``last`` is the maximum set id.
    """

    edge: np.ndarray
    ending: list[int]
    longest_rest: int
    least_size: int
    last: int
    children: list[_TrieNode] = field(default_factory=list)


def _build_tree(set_ids: range, paths: list[np.ndarray], sizes: list[int]) -> _TrieNode:
    """Build a compressed trie of the given sets, merging each single-child chain into one edge."""
    roots: list[_TrieNode] = []
    stack = [
        (sorted(set_ids, key=lambda i: paths[i].astype(">u4").tobytes()), 0, roots)
    ]
    while stack:
        members, depth, siblings = stack.pop()
        # The paths are sorted, so the common prefix of the first and last is common to all.
        first = paths[members[0]][depth:]
        last = paths[members[-1]][depth:]
        prefix_len = int(
            np.append(first[: len(last)] == last[: len(first)], False).argmin()
        )
        depth += prefix_len
        terminal_ids = [i for i in members if len(paths[i]) == depth]
        max_suffix_len = max(len(paths[i]) for i in members) - depth
        node = _TrieNode(
            first[:prefix_len],
            terminal_ids,
            max_suffix_len,
            min(sizes[i] for i in members),
            max(members),
        )
        siblings.append(node)
        for _, branch in groupby(
            members[len(terminal_ids) :], key=lambda i: paths[i][depth]
        ):
            stack.append((list(branch), depth, node.children))
    return roots[0]


def _traverse_tree(
    root: _TrieNode,
    query_ids: np.ndarray,
    membership: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    """Yield ``(query id, larger set id, overlap)`` rows for the pairs that reach ``threshold``.

    ``membership[element, i]`` is true if set ``query_ids[i]`` contains the element.
    """
    cumulative_counts = membership.cumsum(axis=0, dtype=np.int32)
    n_elements = membership.sum(axis=0)
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator
    stack = [(root, np.arange(len(query_ids)), np.zeros(len(query_ids), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        remaining = n_elements[active]
        query_sizes = sizes[query_ids[active]]
        if len(node.edge):
            overlap = (
                overlap
                + membership[node.edge, : active[-1] + 1].sum(axis=0, dtype=np.int32)[
                    active
                ]
            )
            remaining = remaining - cumulative_counts[node.edge[-1], active]
        for set_id in node.ending:
            is_match = (
                overlap_weight * overlap >= size_weight * (query_sizes + sizes[set_id])
            ) & (query_ids[active] < set_id)
            matched_ids = query_ids[active[is_match]]
            yield np.column_stack(
                [matched_ids, np.full(len(matched_ids), set_id), overlap[is_match]]
            )
        max_overlap = overlap + np.minimum(remaining, node.longest_rest)
        can_match = overlap_weight * max_overlap >= size_weight * (
            query_sizes + node.least_size
        )
        active = active[can_match]
        overlap = overlap[can_match]
        for child in node.children:
            if n_earlier := active.searchsorted(child.last - query_ids[0]):
                stack.append((child, active[:n_earlier], overlap[:n_earlier]))


def find_similar_pairs(
    elements: np.ndarray, bounds: np.ndarray, threshold: Fraction, n_left: int = 0
) -> np.ndarray:
    """Return ``(i, j, overlap)`` rows, ``i < j``, for the set pairs whose Jaccard similarity reaches ``threshold``.

    Each set must be non-empty and sorted ascending, from its rarest element to its most frequent. If ``n_left`` is
    set, the first ``n_left`` sets are the queries and the rest form the tree, so neither side is compared with itself.
    """
    _, ranks, counts = np.unique(-elements, return_inverse=True, return_counts=True)
    # An element that occurs in only one set counts toward that set's size but never toward an overlap.
    is_shared = counts[ranks] > 1
    sizes = np.diff(bounds)
    ranks, n_shared = (np.cumsum(counts > 1) - 1)[ranks[is_shared]], np.count_nonzero(
        counts > 1
    )
    paths = [
        path[::-1]
        for path in np.split(ranks, bounds_of(segment_sums(is_shared, bounds))[1:-1])
    ]
    root = _build_tree(range(n_left, len(paths)), paths, sizes.tolist())
    pairs = [np.empty((0, 3), np.int64)]

    batch_size = max(1, _MAX_CELLS // max(n_shared, 1))
    n_queries = n_left or len(paths)
    for start in range(0, n_queries, batch_size):
        query_ids = np.arange(start, min(start + batch_size, n_queries))
        membership = np.zeros((n_shared, len(query_ids)), bool)
        for column, query_id in enumerate(query_ids):
            membership[paths[query_id], column] = True
        pairs += _traverse_tree(root, query_ids, membership, sizes, threshold)
    return np.concatenate(pairs)


def label_connected_components(n_nodes: int, pairs: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, using ``pairs`` as edges."""
    labels = np.arange(n_nodes)
    while len(pairs := pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]):
        left = labels[pairs[:, 0]]
        right = labels[pairs[:, 1]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
