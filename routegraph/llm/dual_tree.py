"""Dual-tree maximum inner product search (MIPS) between two sets of sparse vectors.

Follows P. Ram and A. G. Gray, "Maximum Inner-Product Search Using Cone Trees", 2012, using bounding boxes
instead of cones. Each tree node stores the element-wise maximum of the vectors below it. Values are
non-negative, so the inner product of an item node and a document node is an upper bound on every score between
them. The node pair is pruned if that bound is below the lowest k-th best score among the node's items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from routegraph.llm.ragged import bounds_of, parent_indices, concat_ranges, segment_sums

FAN_OUT = 4
# Documents under a node at this level are scored as one batch.
LEAF_LEVEL = 2
# Number of leading terms whose presence bits form a vector's sort key.
_N_SORT_TERMS = 62
_EARLIER_DOC_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SparseVectors:
    """CSR vectors: ``bounds[i]:bounds[i + 1]`` selects vector i's distinct indices (``terms``) and ``values``."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> SparseVectors:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        return SparseVectors(
            self.terms[entries], self.values[entries], bounds_of(sizes)
        )

    def run(self, start: int, n_vectors: int) -> SparseVectors:
        bounds = self.bounds[start : start + n_vectors + 1]
        return SparseVectors(
            self.terms[bounds[0] : bounds[-1]],
            self.values[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def parents(self) -> SparseVectors:
        """Return the element-wise maximum of each group of ``FAN_OUT`` consecutive vectors."""
        keys = parent_indices(self.bounds) // FAN_OUT << 32 | self.terms
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        maxima = np.maximum.reduceat(self.values[order], group_starts)
        return SparseVectors(
            keys & 0xFFFFFFFF,
            maxima,
            np.searchsorted(keys >> 32, np.arange(-(-len(self) // FAN_OUT) + 1)),
        )


class VectorTree:
    """Bounding-box tree over sparse vectors, stored level by level.

    ``levels[0]`` holds the vectors permuted by ``order``, and the children of node i start at ``FAN_OUT * i``.

    The most frequent terms should have the lowest ids. Vectors sharing those terms are sorted next to each
    other, which separates languages and topics and keeps the node maxima sparse.
    """

    def __init__(self, vectors: SparseVectors) -> None:
        term_bits = (1 << _N_SORT_TERMS - 1) >> np.minimum(vectors.terms, _N_SORT_TERMS)
        self.order = np.argsort(-segment_sums(term_bits, vectors.bounds), kind="stable")
        self.levels = [vectors.take(self.order)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].parents())
        self.top = len(self.levels) - 1

    def children(self, level: int, nodes: np.ndarray | int) -> np.ndarray:
        child_nodes = np.add.outer(nodes * FAN_OUT, np.arange(FAN_OUT)).ravel()
        return child_nodes[child_nodes < len(self.levels[level - 1])]


class DualTreeSearch:
    """Incremental top-k search over document trees, pruning with the scores found in earlier trees.

    Args:
        item_tree: the tree of item vectors.
        known: each item's top-k scores among other documents, in descending order and padded with 0.
        n_terms: the vector dimension.

    Attributes:
        n_scored: the number of item-document pairs that were scored rather than pruned.
    """

    def __init__(self, item_tree: VectorTree, known: np.ndarray, n_terms: int) -> None:
        self._items = item_tree
        self._scores = known[item_tree.order]
        self.n_scored = 0
        self._holders = np.full_like(self._scores, _EARLIER_DOC_SENTINEL)
        self._node = np.zeros(n_terms, np.int64)
        self._leaf = np.zeros((n_terms, FAN_OUT**LEAF_LEVEL), np.int64)
        self._find_weakest()

    def _find_weakest(self) -> None:
        """Recompute each item node's pruning threshold: the lowest score that can enter one of its items' top k."""
        self._weakest = [np.maximum(self._scores[:, -1], 1)]
        for level in self._items.levels[:-1]:
            self._weakest.append(
                np.minimum.reduceat(
                    self._weakest[-1], np.arange(0, len(level), FAN_OUT)
                )
            )

    def _hopeful(
        self, level: int, nodes: np.ndarray, doc_maxima: SparseVectors
    ) -> np.ndarray:
        """Return the item ``nodes`` that cannot be pruned against ``doc_maxima``. Ties are kept, as they may win."""
        item_maxima = self._items.levels[level].take(nodes)
        self._node[doc_maxima.terms] = doc_maxima.values
        upper_bounds = segment_sums(
            item_maxima.values * self._node[item_maxima.terms], item_maxima.bounds
        )
        self._node[doc_maxima.terms] = 0
        return nodes[upper_bounds >= self._weakest[level][nodes]]

    def _score(
        self, items: np.ndarray, docs: SparseVectors, doc_indices: np.ndarray
    ) -> None:
        item_vectors = self._items.levels[0].take(items)
        doc_coords = (docs.terms, parent_indices(docs.bounds))
        self._leaf[doc_coords] = docs.values
        products = (
            self._leaf.take(item_vectors.terms, axis=0) * item_vectors.values[:, None]
        )
        self._leaf[doc_coords] = 0
        scores = np.add.reduceat(products, item_vectors.bounds[:-1])[:, : len(docs)]
        self.n_scored += scores.size
        meets_threshold = scores.max(axis=1) >= self._weakest[0][items]
        if meets_threshold.any():
            items = items[meets_threshold]
            scores = scores[meets_threshold]
            candidate_docs = np.hstack(
                [self._holders[items], np.broadcast_to(doc_indices, scores.shape)]
            )
            scores = np.hstack([self._scores[items], scores])
            top_k = np.lexsort((candidate_docs, -scores))[:, : self._scores.shape[1]]
            self._scores[items] = np.take_along_axis(scores, top_k, axis=1)
            self._holders[items] = np.take_along_axis(candidate_docs, top_k, axis=1)
            self._find_weakest()

    def _descend(
        self,
        docs: VectorTree,
        doc_level: int,
        doc_node: int,
        item_level: int,
        item_nodes: np.ndarray,
    ) -> None:
        """Recursively search one document node against a set of item nodes at the same item level."""
        item_nodes = self._hopeful(
            item_level, item_nodes, docs.levels[doc_level].run(doc_node, 1)
        )
        if not len(item_nodes):
            return
        if item_level > max(doc_level - LEAF_LEVEL, 0):
            self._descend(
                docs,
                doc_level,
                doc_node,
                item_level - 1,
                self._items.children(item_level, item_nodes),
            )
        elif doc_level > LEAF_LEVEL:
            for child in docs.children(doc_level, doc_node).tolist():
                self._descend(docs, doc_level - 1, child, item_level, item_nodes)
        else:
            start = doc_node * FAN_OUT**doc_level
            n_docs = FAN_OUT**doc_level
            self._score(
                item_nodes,
                docs.levels[0].run(start, n_docs),
                docs.order[start : start + n_docs],
            )

    def search(self, docs: VectorTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(item, document, score)`` arrays for the ``docs`` that enter an item's top k with a score above 0.

        Ties go to the lower document index, and documents in this tree take precedence over those of earlier
        trees. The result therefore contains every candidate needed for downstream tie-breaking.
        """
        self._holders[:] = _EARLIER_DOC_SENTINEL
        self._descend(
            docs, docs.top, 0, self._items.top, np.arange(len(self._items.levels[-1]))
        )
        matches = np.nonzero(
            (self._holders != _EARLIER_DOC_SENTINEL) & (self._scores > 0)
        )
        return (
            self._items.order[matches[0]],
            self._holders[matches],
            self._scores[matches],
        )
