"""Iterative algorithms shared by the searches: label relaxation to convergence and path sums over a DAG."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, when

from routegraph.plans.joins import union_all
from routegraph.plans.layout import EdgeLayout
from routegraph.plans.resting import StableStateCache
from routegraph.plans.scratch import checkpoint, discard, checkpoint_with_metrics
from routegraph.plans.sessions import rebind_to_session

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Move the state to the stable-state cache once it has at least this many rows and at most this fraction changes.
MIN_RESTING_ROWS = 150_000
MAX_CHANGING_SHARE = 0.15
# Number of frontier expansions that sum_over_paths batches into one Spark job.
WAVES_PER_JOB = 4


@dataclass(frozen=True)
class RelaxationResult:
    """Result of a relaxation run. Pass ``state`` to another run to resume."""

    state: DataFrame
    steps: int
    settled: bool


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _is_mostly_stable(n_rows: int, n_changed: int) -> bool:
    return n_rows >= MIN_RESTING_ROWS and n_changed <= n_rows * MAX_CHANGING_SHARE


class Relaxation:
    """Synchronous label-correcting search in the style of Bellman-Ford.

    The state has one row per ``by`` group and reached ``node``, with one column per label and a
    ``changed`` flag. In each iteration, only changed rows send candidate labels along their edges.
    Candidates are aggregated per destination before and after the shuffle, then merged into the state.

    A search ends with a long tail of iterations in which few rows change. A large state is then moved
    to a read-only cache, and only the rows that change afterwards are checkpointed.

    Args:
        layout: the partitioned edges.
        candidates: each label's candidate value at ``dst``, as an expression over the state row and
            the edge. May also include a ``by`` column that changes along an edge.
        by: non-null columns that identify independent searches.
        where: predicate that a state row must satisfy to traverse an edge.
        merge: aggregate that combines labels; must be idempotent and order-independent.
        trim: prunes rows that cannot affect the result; applied to the merged candidates and the new state.
        after: updates each row of the new state.
        carry: state columns written only by ``after``; null for a newly reached node.
        before: prepares the changed rows for the join with the edges.
        candidate_filter: prunes merged candidates; unlike ``trim``, it is not applied to the state.
        handle_skew: salt hot frontier keys; use when many concurrent searches at one node could overload a task.
    """

    def __init__(
        self,
        layout: EdgeLayout,
        candidates: Mapping[str, Column],
        *,
        by: Sequence[str] = (),
        where: Column | None = None,
        merge: Callable[[Column], Column] = F.min,
        trim: Transform | None = None,
        after: Transform | None = None,
        carry: Sequence[str] = (),
        before: Transform = _identity,
        candidate_filter: Transform = _identity,
        handle_skew: bool = False,
    ) -> None:
        self._layout = layout
        self._where = where
        self._may_crowd = handle_skew
        self._before = before
        self._sift = candidate_filter
        self._trim = trim or _identity
        self._after = after or _identity
        # Cached rows may be stale, which is only safe with a plain minimum.
        self._can_rest = merge is F.min and trim is None and not carry
        self._changed = col("changed")
        # Put the node first, because sorts start by comparing a prefix of the first key.
        self._keys = ["node", *by]
        self._targets = [col("dst").alias("node")]
        self._targets += [candidates.get(name, col(name)).alias(name) for name in by]

        self._labels = [name for name in candidates if name not in by]
        self._best_offers = [
            merge(candidates[name]).alias(name) for name in self._labels
        ]
        best = {name: merge(col(name)) for name in self._labels}
        # Candidates have a null flag, which distinguishes them from a node's existing state row.
        is_existing = self._changed.isNotNull()
        unchanged = (
            best[name].eqNullSafe(merge(when(is_existing, col(name)))) for name in best
        )
        self._new_row = [
            *(label.alias(name) for name, label in best.items()),
            *(first(name, ignorenulls=True).alias(name) for name in carry),
            (~reduce(and_, unchanged)).alias("changed"),
        ]

    def step(
        self,
        state: DataFrame,
        candidate_filter: Transform = _identity,
        n_changed: int = 0,
    ) -> DataFrame:
        """Build the plan for one iteration, applying ``candidate_filter`` before merging into the state."""
        outgoing = self._layout.leaving(
            self._before(state.filter(self._changed)), n_changed, self._may_crowd
        )
        if self._where is not None:
            outgoing = outgoing.filter(self._where)
        candidates = candidate_filter(
            self._sift(
                self._trim(outgoing.groupBy(*self._targets).agg(*self._best_offers))
            )
        )
        merged = union_all([state, candidates]).groupBy(*self._keys).agg(*self._new_row)
        return self._after(self._trim(merged))

    def run(
        self,
        seeds: DataFrame,
        max_steps: int | None = None,
        stop_condition: Column | None = None,
    ) -> RelaxationResult:
        """Iterate until the state converges, ``max_steps`` is reached, or a changed row meets ``stop_condition``.

        ``seeds`` is the initial state; if it has no ``changed`` column, all rows are treated as changed.
        Each state is checkpointed, then deleted as soon as the next checkpoint is written.
        """
        if "changed" not in seeds.columns:
            seeds = seeds.withColumn("changed", lit(True))
        metrics = (
            count("*").alias("rows"),
            count_if(self._changed).alias("changed"),
            count_if(
                lit(False) if stop_condition is None else self._changed & stop_condition
            ).alias("halting"),
        )
        snapshot, counts = checkpoint_with_metrics(seeds, *metrics)
        state = rebind_to_session(snapshot, self._layout.session).repartition(
            *self._keys
        )
        steps = 0
        with StableStateCache(self._keys, self._labels) as cache:
            while counts["changed"] and not counts["halting"] and steps != max_steps:
                if self._can_rest and _is_mostly_stable(
                    counts["rows"], counts["changed"]
                ):
                    cache.add(state, counts["rows"])
                    state = state.filter(self._changed)
                next_state = self.step(state, cache.beaten_by, counts["changed"])
                state, counts = checkpoint_with_metrics(next_state, *metrics)
                discard(snapshot)
                snapshot, steps = state, steps + 1
                logger.info(
                    "Step %d changed %d of %d rows",
                    steps,
                    counts["changed"],
                    counts["rows"],
                )
            snapshot = cache.complete(snapshot)
        return RelaxationResult(
            rebind_to_session(snapshot, self._layout.spark),
            steps,
            settled=not counts["changed"],
        )

    def settle(self, seeds: DataFrame) -> DataFrame:
        """Run to convergence and return the final labels of all reached nodes."""
        return self.run(seeds).state.drop("changed")


def sum_over_paths(
    dag: EdgeLayout, seeds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """For each node, sum the seed's ``amount`` over all paths from any seed to that node.

    Zero-length paths are included, and the edges must be acyclic within each ``by`` group. Each frontier
    covers paths of one length and depends only on the previous frontier, so no other state is needed.
    """
    keys = ["node", *by]
    targets = [col("dst").alias("node"), *by]
    total = F.sum("amount").alias("amount")
    is_last_frontier = col("is_front")
    checkpoints = []

    def checkpoint_frontiers(frontiers: list[DataFrame]) -> DataFrame | None:
        """Checkpoint the frontiers together and return the last one, or None if it is empty."""
        flagged = union_all(
            [*frontiers[:-1], frontiers[-1].withColumn("is_front", lit(True))]
        )
        batch, counts = checkpoint_with_metrics(
            flagged, count_if(is_last_frontier).alias("front")
        )
        checkpoints.append(batch)
        return (
            batch.filter(is_last_frontier).drop("is_front") if counts["front"] else None
        )

    frontier = checkpoint_frontiers(
        [rebind_to_session(checkpoint(seeds), dag.session).groupBy(*keys).agg(total)]
    )
    while frontier is not None:
        frontiers = []
        for _ in range(WAVES_PER_JOB):
            # A lazy checkpoint only truncates the plan; nothing is computed until checkpoint_frontiers runs.
            frontier = (
                dag.leaving(frontier)
                .groupBy(*targets)
                .agg(total)
                .checkpoint(eager=False)
            )
            frontiers.append(frontier)
        frontier = checkpoint_frontiers(frontiers)
    totals = checkpoint(union_all(checkpoints).groupBy(*keys).agg(total))
    for batch in checkpoints:
        discard(batch)
    return rebind_to_session(totals, dag.spark)
