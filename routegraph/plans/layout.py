"""Edges partitioned once for repeated joins, with hub edges salted across tasks to avoid skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
)

from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import checkpoint, checkpoint_with_count, discard, spill
from routegraph.plans.sessions import MAX_LISTED_VALUES, rebind_to_session, loop_session

MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 4_000_000
# Shuffle blocks grow quadratically with the partition count. Past this cap, partitions grow and sorts spill instead.
MAX_PARTITIONS = 50_000
# A node is a hub if its out-degree exceeds both this threshold and a quarter of the average partition size.
MIN_HUB_EDGES = 50_000
# Salt buckets (lanes) are hash-partitioned; many small buckets balance better than a few large ones.
LANES_PER_SHARE = 8
_DRAWS_PER_HUB = 1000
# Prune cached batches by frontier node only if the table has this many edges per frontier node
# and is large enough to justify collecting the nodes to the driver.
MIN_EDGES_PER_LISTED_NODE = 20_000
MIN_PRUNED_EDGES = 1_000_000
# A node is a hot key if it has at least this many frontier rows and produces at least this many joined rows.
MIN_CROWD_ROWS = 32
MIN_CROWD_PAIRS = 200_000


def partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses as many cores as ``n_rows`` justifies, with several tasks each if needed."""
    cores = spark.sparkContext.defaultParallelism
    tasks = cores * ceil(n_rows / (cores * MAX_PARTITION_ROWS))
    return max(2, min(tasks, ceil(n_rows / MIN_PARTITION_ROWS), MAX_PARTITIONS))


class EdgeLayout:
    """An edge table that is shuffled and sorted by ``src`` once, and cached within a ``with`` block.

    Hub edges are salted across partitions using the ``lane`` column, and a hub's frontier rows are
    replicated for every salt value. The cache is backed by a checkpoint; ``edges`` remains readable
    after the block exits.

    Args:
        edges: DataFrame with ``src``, ``dst`` and any additional columns.
        by: columns that group the edges into separate graphs; frontiers must also have them.
        searches: number of concurrent whole-graph searches, used to size the partitions.
        state_rows: expected row count of the state, if it may exceed the edge count.
        reusable: also checkpoint the sorted partitions, so later ``with`` blocks avoid a shuffle.
        base: a reusable layout of additional edges to search together with these.
    """

    def __init__(
        self,
        edges: DataFrame,
        by: Sequence[str] = (),
        searches: int = 1,
        state_rows: int = 0,
        *,
        reusable: bool = False,
        base: EdgeLayout | None = None,
    ) -> None:
        self.spark, self._base = edges.sparkSession, base
        self.edges, self.n_edges = checkpoint_with_count(edges)
        n_rows = max(self.n_edges * searches, state_rows)
        self._partitions = (
            base._partitions if base else partition_count(self.spark, n_rows)
        )
        self.session = loop_session(self.spark, self._partitions)
        self._node_keys = self._keys = ["src", *by]
        self._crowds = None

        df = rebind_to_session(self.edges, self.session)
        self._hubs = self._find_hubs(
            max(MIN_HUB_EDGES, self.n_edges // (4 * self._partitions))
        )
        if self._hubs is not None:
            salt = pmod(F.hash(*df.columns), col("n_lanes"))
            df = self._with_lane_counts(df).withColumn("lane", salt).drop("n_lanes")
            self._keys = [*self._node_keys, "lane"]
        df = df.repartition(*self._keys).sortWithinPartitions(*self._keys)
        self._most_listed = 0
        if self.n_edges >= MIN_PRUNED_EDGES:
            self._most_listed = min(
                MAX_LISTED_VALUES, self.n_edges // MIN_EDGES_PER_LISTED_NODE
            )
            df = df.withColumn("place", self._place())
        self._placed = checkpoint(df) if reusable else df

    def _place(self) -> Column:
        """Return a row's partition id. Each partition spans all node ids, so those alone would match a batch in each."""
        return pmod(F.hash(*self._keys), lit(self._partitions))

    def _find_hubs(self, degree_threshold: int) -> DataFrame | None:
        """Return the hubs with their salt bucket count ``n_lanes``, or None if there are no hubs."""
        if self.n_edges <= degree_threshold:
            return None
        # Salting only affects partitioning, so degrees estimated from a sample are sufficient.
        fraction = min(1.0, _DRAWS_PER_HUB / degree_threshold)
        sample_counts = (
            self.edges.sample(fraction, seed=0).groupBy(*self._node_keys).count()
        )
        skew_factor = col("count") / (degree_threshold * fraction)
        hubs = sample_counts.filter(skew_factor > 1).select(
            *self._node_keys, LANES_PER_SHARE * F.ceil(skew_factor)
        )
        hubs, n_hubs = checkpoint_with_count(hubs.toDF(*self._node_keys, "n_lanes"))
        if not n_hubs:
            discard(hubs)
        return rebind_to_session(hubs, self.session) if n_hubs else None

    def _with_lane_counts(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: the hub threshold allows at most about four hubs per partition.
        return df.join(broadcast(self._hubs), self._node_keys, "left").fillna(
            1, ["n_lanes"]
        )

    def _holds_any_of(self, frontier: DataFrame) -> Column:
        """Build an edge predicate that prunes cached batches by their statistics; always true for too many keys."""
        keys = (col(key).cast(self._placed.schema[key].dataType) for key in self._keys)
        partition_nodes = frontier.select(*keys).select(self._place(), "src").collect()
        if len(partition_nodes) > MAX_LISTED_VALUES:
            return lit(True)
        by_partition = defaultdict(list)
        for part, node in sorted(set(partition_nodes)):
            by_partition[part].append(node)
        conditions = (
            (col("place") == part) & col("src").isin(nodes)
            for part, nodes in by_partition.items()
        )
        return reduce(or_, conditions, lit(False))

    def _paired(self, frontier: DataFrame, listed: bool = False) -> DataFrame:
        """Join ``frontier`` with the edges. If ``listed``, skip cached batches that cannot contain a match."""
        edges = self._placed
        if self._hubs is not None:
            all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
            frontier = (
                self._with_lane_counts(frontier)
                .withColumn("lane", all_salts)
                .drop("n_lanes")
            )
        if listed:
            edges = edges.filter(self._holds_any_of(frontier))
        return edges.drop("place").join(frontier, self._keys).drop("lane")

    def _paired_in_pieces(self, frontier: DataFrame) -> DataFrame:
        """Join with the edges, salting the frontier rows of hot keys and replicating their edges per salt value."""
        keys = self._node_keys
        key_counts = frontier.groupBy(*keys).agg(count("*").alias("n_rows"))
        joined = self._paired(key_counts.filter(col("n_rows") >= MIN_CROWD_ROWS))
        skew_factor = least(
            floor(F.sum("n_rows") / MIN_CROWD_PAIRS), lit(self._partitions)
        )
        hot_keys = (
            joined.groupBy(*keys)
            .agg((LANES_PER_SHARE * skew_factor).alias("n_pieces"))
            .filter("n_pieces > 0")
        )
        if not hot_keys.count():
            return self._paired(frontier)
        self._forget_crowds()
        self._crowds = spill(hot_keys)
        n_hot_keys = self._crowds.count()
        n_salts = col("n_pieces")
        all_salts = explode(sequence(lit(0), n_salts - 1))
        replicated_edges = self._paired(self._crowds).withColumn("piece", all_salts)
        skewed_rows = skew_join(frontier, self._crowds, keys, table_rows=n_hot_keys)
        salted_rows = skewed_rows.withColumn(
            "piece", pmod(F.hash(*frontier.columns), n_salts)
        )
        salted_join = replicated_edges.join(
            salted_rows, [*keys, "piece", "n_pieces"]
        ).drop("piece", "n_pieces")
        unskewed_rows = skew_join(frontier, self._crowds, keys, "left_anti", n_hot_keys)
        return self._paired(unskewed_rows).unionByName(salted_join)

    def _forget_crowds(self) -> None:
        if self._crowds is not None:
            discard(self._crowds)
            self._crowds = None

    def leaving(
        self, frontier: DataFrame, n_rows: int = 0, handle_skew: bool = False
    ) -> DataFrame:
        """Join each ``frontier`` row with the outgoing edges of its ``node``, which is renamed to ``src``.

        Given the row count ``n_rows``, a small frontier skips most edges, and ``handle_skew`` salts the
        frontier's hot keys across tasks. A salted result must be consumed before the next call.
        """
        df = rebind_to_session(frontier, self.session).withColumnRenamed("node", "src")
        if handle_skew and n_rows >= MIN_CROWD_ROWS:
            joined = self._paired_in_pieces(df)
        else:
            joined = self._paired(df, listed=0 < n_rows <= self._most_listed)
        return (
            joined.unionByName(self._base.leaving(frontier, n_rows, handle_skew))
            if self._base
            else joined
        )

    def discard(self) -> None:
        """Delete the checkpoint files of a reusable layout that is no longer needed."""
        discard(self.edges)
        discard(self._placed)

    def __enter__(self) -> EdgeLayout:
        self._placed.persist()
        if self._base:
            self._base.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._placed.unpersist()
        self._forget_crowds()
        if self._base:
            self._base.__exit__(*exc_info)
