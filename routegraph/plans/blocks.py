"""Block-partitioned whole-graph searches with a fixed number of numeric labels per node.

Nodes are hash-partitioned into blocks of bounded size and indexed once. Each iteration is one Spark job, in which
every block runs vectorized operations and sends one packed message of candidate labels to each other block. Only
these messages are shuffled; node ids are never compared or moved again. For local searches or path-valued labels,
use ``loops.Relaxation``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from routegraph.functions import label_rules, node_blocks
from routegraph.functions.label_rules import MinDistanceRule, PropagationRule
from routegraph.functions.node_blocks import (
    EDGES,
    INBOUND,
    NAMES,
    TARGETS,
    NodeBlockTasks,
)
from routegraph.plans.joins import union_all
from routegraph.plans.layout import partition_count
from routegraph.plans.scratch import discard, spill
from routegraph.plans.sessions import rebind_to_session
from routegraph.plans.shards import MESSAGE_SCHEMA, Shards

logger = logging.getLogger(__name__)

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(label_rules)
cloudpickle.register_pickle_by_value(node_blocks)

# Out-degree threshold for hubs. A hub's label is replicated to every block and its edges are split across them.
HUB_EDGES = 100_000
# Fraction of edges sampled to estimate degrees and graph size. Estimates suffice, as they only affect partitioning.
SAMPLE_FRACTION = 0.002
# Cost of an edge in equivalent plain-join rows: the larger of _ROWS_PER_EDGE and label columns / _COLUMNS_PER_ROW.
_ROWS_PER_EDGE = _COLUMNS_PER_ROW = 4


class BlockGraph:
    """Context manager holding a block-partitioned graph and the labels from its latest search.

    Args:
        edges: ``src``, ``dst`` and integer weight columns (null or non-negative). Scanned twice.
        width: number of label columns, used to size the blocks.
        keep_parallel: keep parallel edges instead of merging them into their minimum weights.
        whole_pairs: colocate parallel edges in one block even if their source is a hub.
    """

    def __init__(
        self,
        edges: DataFrame,
        width: int = 1,
        keep_parallel: bool = False,
        whole_pairs: bool = False,
    ) -> None:
        self._spark = edges.sparkSession
        self._node_type = edges.schema["src"].dataType.simpleString()
        self._weights = weights = [
            name for name in edges.columns if name not in ("src", "dst")
        ]
        sample_counts = edges.sample(SAMPLE_FRACTION, seed=0).rollup("src").count()
        degrees = dict(
            sample_counts.filter(
                f"src is null or count >= {HUB_EDGES * SAMPLE_FRACTION}"
            ).collect()
        )
        n_rows = int(degrees.pop(None, 0) / SAMPLE_FRACTION) * max(
            _ROWS_PER_EDGE, width // _COLUMNS_PER_ROW
        )
        self._blocks = blocks = NodeBlockTasks(
            partition_count(self._spark, n_rows), sorted(degrees)
        )
        self._shards = shards = Shards(self._spark, blocks.n_blocks)

        hub_edge_block = (
            self._hashed("src", "dst") if whole_pairs else self._hashed(*edges.columns)
        )
        block = when(self._is_hub("src"), hub_edge_block).otherwise(self._hashed("src"))
        dst_block = when(self._is_hub("dst"), blocks.n_blocks).otherwise(
            self._hashed("dst")
        )
        df = rebind_to_session(edges, shards.session).withColumn("block", block)
        # Add a placeholder row per block, since a block without edges may still own destination nodes.
        df = union_all(
            [df, shards.session.range(blocks.n_blocks, numPartitions=1).toDF("block")]
        )
        by_block = (
            df.select("*", shards.key("block"))
            .repartition("key")
            .withColumn("home", dst_block)
            .groupBy("key")
        )
        messages = by_block.applyInArrow(
            lambda rows: blocks.number_edges(rows, weights, keep_parallel),
            MESSAGE_SCHEMA,
        )
        self._graph = shards.step(blocks.number_nodes, shards.delivered(messages))
        self._rule = self._state = None

    def _is_hub(self, column: str) -> Column:
        return col(column).isin(self._blocks.hubs)

    def _hashed(self, *columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(self._blocks.n_blocks))

    def _parts(self, *tags: int) -> DataFrame:
        return self._graph.kept.filter(col("tag").isin(*tags))

    def _forget_labels(self) -> None:
        if self._state is not None:
            discard(self._state.saved)
            self._state = None

    def _seed_parts(self, rule: PropagationRule, seeds: DataFrame) -> DataFrame:
        """Pack the value columns of ``seeds`` and route them to the blocks that store each ``node``."""
        blocks = self._blocks
        shards = self._shards
        columns = [name for name in seeds.columns if name != "node"]
        seeds = rebind_to_session(seeds, shards.session).withColumn(
            "node", col("node").cast(self._node_type)
        )
        all_blocks = sequence(lit(0), lit(blocks.n_blocks - 1))
        owner_blocks = when(self._is_hub("node"), all_blocks).otherwise(
            array(self._hashed("node"))
        )
        block_seeds = seeds.filter("node is not null").withColumn(
            "block", explode(owner_blocks)
        )
        by_block = block_seeds.select("*", shards.key("block")).groupBy("key")
        messages = by_block.applyInArrow(
            lambda rows: blocks.pack_seeds(rule, rows, columns), MESSAGE_SCHEMA
        )
        return shards.delivered(messages)

    def settle(self, rule: PropagationRule, seeds: DataFrame) -> None:
        """Propagate the value columns of ``seeds`` until convergence, ignoring any ``node`` not in the graph."""
        edges = self._parts(EDGES, INBOUND)
        inputs = [self._parts(NAMES), self._seed_parts(rule, seeds)]
        step = 0
        step_fn = (
            self._blocks.column_step
            if isinstance(rule, MinDistanceRule)
            else self._blocks.step
        )
        while inputs:
            state = self._shards.step(partial(step_fn, rule, step), edges, *inputs)
            logger.info("Step %d sent %d rows of offers", step, state.n_sent)
            self._forget_labels()
            self._rule, self._state, step = rule, state, step + 1
            inputs = [state.kept, state.sent] if state.n_sent else []

    def _node_rows(
        self, columns: Sequence[str], data_type: str, *parts: DataFrame
    ) -> DataFrame:
        schema = ", ".join(
            [f"node {self._node_type}", *(f"{name} {data_type}" for name in columns)]
        )
        build_rows = partial(self._blocks.node_rows, [data_type] * len(columns))
        return spill(
            self._shards.rows(build_rows, schema, self._parts(NAMES), *parts),
            reader=self._spark,
        )

    def nodes(self) -> DataFrame:
        """Return every ``node`` as a spilled DataFrame."""
        return self._node_rows([], "bigint")

    def labels(self, columns: Sequence[str], data_type: str = "bigint") -> DataFrame:
        """Spill and return every ``node`` with its last labels as ``columns``; missing integers are null."""
        return self._node_rows(columns, data_type, self._state.kept)

    def offers(
        self, columns: Sequence[str], only_best: bool = False, where: str = "true"
    ) -> DataFrame:
        """Spill and return the edges that produce candidates from the final labels, with those as ``columns``.

        With ``only_best``, a candidate is null unless it equals the label of the edge's destination.
        """
        blocks = self._blocks
        shards = self._shards
        labels = self._state.kept
        parts = [self._parts(EDGES, NAMES, TARGETS), labels]
        if only_best:
            parts.append(
                shards.delivered(
                    shards.rows(
                        blocks.replies, MESSAGE_SCHEMA, self._parts(INBOUND), labels
                    )
                )
            )
        numeric_fields = (f"{name} bigint" for name in (*self._weights, *columns))
        schema = ", ".join(
            [f"src {self._node_type}", f"dst {self._node_type}", *numeric_fields]
        )
        rows = shards.rows(
            partial(blocks.edge_rows, self._rule, only_best), schema, *parts
        )
        return spill(rows.filter(where), reader=self._spark)

    def __enter__(self) -> BlockGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget_labels()
        discard(self._graph.saved)
