"""Cache of mostly stable labels, so that late search iterations do not have to rewrite them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least

from routegraph.plans.joins import union_all
from routegraph.plans.scratch import checkpoint, discard


class _CacheLayer(NamedTuple):
    rows: DataFrame
    n_rows: int

    def release(self) -> None:
        self.rows.unpersist()
        discard(self.rows)


class StableStateCache:
    """Earlier states of a minimum-label search, sorted and cached for comparison with candidate labels.

    Cached rows may be stale. This is safe because the improved row is in a later layer or in the
    current state, and only the minimum across all of them is used.
    """

    def __init__(self, keys: Sequence[str], labels: Sequence[str]) -> None:
        self._keys, self._labels = keys, labels
        # Spark's cache lookup only matches a layer if it shares no columns with the rest of the plan.
        self._resting_name = {name: f"resting_{name}" for name in (*keys, *labels)}
        self._layers: list[_CacheLayer] = []

    def add(self, state: DataFrame, n_rows: int) -> None:
        """Cache ``state`` as a new layer, compacting layers of similar size to keep the layer count low."""
        compacted = []
        while self._layers and self._layers[-1].n_rows <= 2 * n_rows:
            compacted.append(self._layers.pop())
            n_rows += compacted[-1].n_rows
        renamed = (
            self._least(state, compacted)
            .drop("changed")
            .withColumnsRenamed(self._resting_name)
        )
        cached_df = checkpoint(
            renamed.sortWithinPartitions(*map(self._resting_name.get, self._keys))
        ).persist()
        # Materialize the cache to get exact size statistics; estimates would compound from layer to layer.
        self._layers.append(_CacheLayer(cached_df, cached_df.count()))
        for layer in compacted:
            layer.release()

    def beaten_by(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that are new or improve on a cached label, each merged with its cached row."""
        for layer in self._layers:
            keys_match, improves, min_labels = self._comparison
            candidates = (
                candidates.join(layer.rows, keys_match, "left")
                .filter(improves)
                .select(*self._keys, *min_labels)
            )
        return candidates

    def complete(self, state: DataFrame) -> DataFrame:
        """Replace the ``state`` checkpoint with one that also includes the cached rows, if there are any."""
        if not self._layers:
            return state
        full_state = checkpoint(self._least(state, self._layers))
        discard(state)
        return full_state

    def _least(self, state: DataFrame, layers: Sequence[_CacheLayer]) -> DataFrame:
        if not layers:
            return state
        original_names = {
            cached_name: name for name, cached_name in self._resting_name.items()
        }
        combined = union_all(
            [
                state,
                *(layer.rows.withColumnsRenamed(original_names) for layer in layers),
            ]
        )
        min_labels = (F.min(label).alias(label) for label in self._labels)
        return combined.groupBy(*self._keys).agg(
            *min_labels, (count_if("changed") > 0).alias("changed")
        )

    @cached_property
    def _comparison(self) -> tuple[Column, Column, list[Column]]:
        """The join condition, improvement predicate and minimum labels for a candidate and a cached row."""
        cached_cols = {
            name: col(cached_name) for name, cached_name in self._resting_name.items()
        }
        min_labels = {label: least(label, cached_cols[label]) for label in self._labels}
        return (
            reduce(and_, (col(key) == cached_cols[key] for key in self._keys)),
            reduce(
                or_,
                (
                    ~value.eqNullSafe(cached_cols[label])
                    for label, value in min_labels.items()
                ),
            ),
            [value.alias(label) for label, value in min_labels.items()],
        )

    def __enter__(self) -> StableStateCache:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._layers:
            self._layers.pop().release()
