"""Rules for propagating numeric labels along edges and merging them. Arrays have one row per node or edge."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Null sentinel for non-negative integers. Viewed as unsigned, it is greater than all of them.
NONE = -1


def least(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the element-wise minimum, ignoring ``NONE``."""
    return np.minimum(some.view(np.uint64), others.view(np.uint64)).view(np.int64)


def _add_weights(distances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    null_mask = (distances | weights) >> 63
    sums = (distances + weights) | null_mask
    if (sums ^ null_mask).min(initial=0) < 0:
        raise OverflowError(
            "ARITHMETIC_OVERFLOW: the cost of a route overflows 64 bits"
        )
    return sums


@dataclass(frozen=True)
class PropagationRule:
    """Base propagation rule. Candidate labels have ``width`` columns; ``nothing`` is the identity for merging."""

    width: int
    nothing = NONE

    def no_offers(self, n_nodes: int) -> np.ndarray:
        return np.full((n_nodes, self.width), self.nothing)

    def no_labels(self, n_nodes: int) -> np.ndarray:
        return self.no_offers(n_nodes)

    def seeded(self, seeds: np.ndarray) -> np.ndarray:
        """Convert seeds into the initial candidates of a search."""
        return seeds

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the candidate for each edge's target from the label of its source."""
        raise NotImplementedError

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Combine candidates for the same nodes. Must be commutative and associative."""
        return least(some, others)

    def absorb(
        self, current: np.ndarray, candidates: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated labels and the changes to propagate. Seeds are applied in step 0."""
        best = self.merge(current, candidates)
        return best, np.where(
            (best != current).any(axis=1, keepdims=True), best, self.nothing
        )


class MinDistanceRule(PropagationRule):
    """Propagate independent distances column by column. Label columns cycle through the edge weight columns."""

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return _add_weights(
            labels,
            (
                weights
                if labels.ndim == 1
                else np.tile(weights, self.width // weights.shape[1])
            ),
        )


class BitsetUnionRule(PropagationRule):
    """Merge bitsets by union. An edge's first weight column is a mask of the bits it propagates."""

    nothing = 0

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return labels & weights[:, :1]

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        return some | others

    def absorb(
        self, current: np.ndarray, candidates: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return current | candidates, candidates & ~current


@dataclass(frozen=True)
class BitsetIntersectionRule(PropagationRule):
    """Intersect bitsets stored in ``word_bits``-bit words. An edge clears bits in ``[first weight, second weight)``."""

    word_bits: int

    def _below(self, n_bits: np.ndarray) -> np.ndarray:
        return (
            1
            << np.clip(
                n_bits - self.word_bits * np.arange(self.width), 0, self.word_bits
            )
        ) - 1

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return labels & self._below(weights[:, :1]) | ~self._below(weights[:, 1:])

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        return some & others


@dataclass(frozen=True)
class PathSumRule(PropagationRule):
    """Sum seed values over all paths. An edge's weight is a bitmask of the columns it propagates.

    The edges of each column must form a DAG.
    """

    with_empty_path: bool = True
    nothing = 0.0

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.where(weights & (1 << np.arange(self.width)), labels, 0.0)

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        return some + others

    def absorb(
        self, current: np.ndarray, candidates: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            current + candidates if step or self.with_empty_path else current
        ), candidates


class NearestOriginsRule(PropagationRule):
    """Track the nearest distinct origins as distance columns followed by id columns. Ties go to the lower id."""

    def seeded(self, seeds: np.ndarray) -> np.ndarray:
        candidates = self.no_offers(len(seeds))
        candidates[:, [0, self.width // 2]] = seeds
        return candidates

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        distances, origins = np.hsplit(labels, 2)
        return np.hstack([_add_weights(distances, weights), origins])

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        k = self.width // 2
        sentinel = np.iinfo(np.uint64).max
        halves = zip(np.vsplit(some.T, 2), np.vsplit(others.T, 2))
        distances, origins = (
            np.ascontiguousarray(np.vstack(half)).view(np.uint64) for half in halves
        )
        best = np.empty((self.width, len(some)), np.uint64)
        for rank in range(k):
            best[rank] = distances.min(axis=0)
            best[k + rank] = np.where(distances == best[rank], origins, sentinel).min(
                axis=0
            )
            is_selected = origins == best[k + rank]
            distances[is_selected] = origins[is_selected] = sentinel
        return best.view(np.int64).T


@dataclass(frozen=True)
class HarmonicSumRule(BitsetUnionRule):
    """Propagate bitmap sketches, each seeded with one bit index, and accumulate ``cardinality increase / step``.

    The sum is stored as a double in an extra column. ``sizes`` maps a sketch's popcount to its estimated cardinality.
    """

    sizes: tuple[float, ...]

    def no_labels(self, n_nodes: int) -> np.ndarray:
        return np.zeros((n_nodes, self.width + 1), np.int64)

    def seeded(self, seeds: np.ndarray) -> np.ndarray:
        return np.where(seeds // 64 == np.arange(self.width), 1 << seeds % 64, 0)

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return labels

    def absorb(
        self, current: np.ndarray, candidates: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = current[:, :-1]
        total = current[:, -1].view(np.float64)
        sizes = np.array(self.sizes)
        merged = bits | candidates
        if step:
            old_size, new_size = (
                sizes[np.bitwise_count(words.view(np.uint64)).sum(axis=1)]
                for words in (bits, merged)
            )
            total = total + (new_size - old_size) / step
        return np.column_stack([merged, total.view(np.int64)]), candidates & ~bits


class KSmallestCostsRule(PropagationRule):
    """Track the ``width`` smallest distinct costs in ascending order."""

    def seeded(self, seeds: np.ndarray) -> np.ndarray:
        return np.pad(seeds, [(0, 0), (0, self.width - 1)], constant_values=NONE)

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return _add_weights(labels, weights)

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        costs = np.ascontiguousarray(np.vstack([some.T, others.T])).view(np.uint64)
        best = np.empty((self.width, len(some)), np.uint64)
        for rank in range(self.width):
            best[rank] = costs.min(axis=0)
            costs[costs == best[rank]] = np.iinfo(np.uint64).max
        return best.view(np.int64).T


class CostThenHopsRule(PropagationRule):
    """Minimize cost, breaking ties by hop count."""

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return _add_weights(labels, np.hstack([weights, np.ones_like(weights)]))

    def merge(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        (cost, hops), (other_cost, other_hops) = (
            some.view(np.uint64).T,
            others.view(np.uint64).T,
        )
        is_better = (cost < other_cost) | ((cost == other_cost) & (hops < other_hops))
        return np.where(is_better[:, None], some, others)


class BottleneckRule(PropagationRule):
    """Minimize the maximum edge weight along a path (minimax path)."""

    def along(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.maximum(labels.view(np.uint64), weights.view(np.uint64)).view(
            np.int64
        )
