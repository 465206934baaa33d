"""Serialized shards that keep their partitioning across jobs, so only the messages between them are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from routegraph.functions import packing
from routegraph.functions.packing import Message, MessagePart, to_sorted_parts
from routegraph.functions.scalars import array_literal
from routegraph.plans.joins import union_all
from routegraph.plans.scratch import checkpoint_with_metrics
from routegraph.plans.sessions import loop_session, shuffle_cleanup_session

# Pickle the task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(packing)

MESSAGE_SCHEMA = "shard bigint, tag bigint, data binary"
_STEP_SCHEMA = "kept array<struct<tag:bigint,data:binary>>, sent array<struct<shard:bigint,tag:bigint,data:binary>>"
_CANDIDATES_PER_KEY = 64


@lru_cache(maxsize=16)
def _find_partition_keys(session: SparkSession, n_shards: int) -> list[int]:
    """Find one key that hashes to each partition. Raw shard IDs would collide, causing skew and empty partitions."""
    candidates_df = session.range(_CANDIDATES_PER_KEY * n_shards, numPartitions=1)
    return sorted(
        key
        for _, key in candidates_df.groupBy(expr(f"pmod(hash(id), {n_shards})"))
        .min("id")
        .collect()
    )


class Step(NamedTuple):
    """A superstep's checkpoint, with the shard state (``kept``) and messages keyed by destination (``sent``)."""

    saved: DataFrame
    kept: DataFrame
    sent: DataFrame
    n_sent: int


class Shards:
    """``n_shards`` groups of ``(key, tag, data)`` parts in an isolated session; the caller must bound shard size."""

    def __init__(self, spark: SparkSession, n_shards: int) -> None:
        self.n_shards = n_shards
        self.session = shuffle_cleanup_session(loop_session(spark, n_shards))
        keys = _find_partition_keys(self.session, n_shards)
        self._keys = array_literal(keys, "bigint")
        self._shard_of = {key: shard for shard, key in enumerate(keys)}
        self._parts = expr("collect_list(struct(tag, data)) as parts")
        self._step_type = StructType.fromDDL(_STEP_SCHEMA)

    def key(self, shard_col: str) -> Column:
        """Return the partition key for the shard ID in ``shard_col``."""
        return self._keys[expr(f"int({shard_col})")].alias("key")

    def delivered(self, messages_df: DataFrame) -> DataFrame:
        """Convert ``MESSAGE_SCHEMA`` rows to parts and repartition them by destination shard."""
        return messages_df.select(self.key("shard"), "tag", "data").repartition("key")

    def gathered(self, *parts: DataFrame) -> DataFrame:
        """Aggregate ``parts`` into one ``(key, parts)`` row per shard."""
        return union_all(parts).groupBy("key").agg(self._parts)

    def step(
        self,
        compute: Callable[
            [int, list[MessagePart]], tuple[list[MessagePart], list[Message]]
        ],
        *parts: DataFrame,
    ) -> Step:
        """Run one superstep, computing each shard's new state and outgoing messages from its ``parts``."""
        shard_by_key = self._shard_of
        result_type = to_arrow_type(self._step_type)

        def compute_shard(keys: pa.Array, tags: pa.Array, data: pa.Array) -> pa.Scalar:
            shard_parts = sorted(
                zip(tags.to_pylist(), data.to_pylist()), key=lambda part: part[0]
            )
            return pa.scalar(
                compute(shard_by_key[keys[0].as_py()], shard_parts), result_type
            )

        # Unlike other Python UDFs, an aggregate UDF lets the checkpoint preserve its partitioning.
        result = arrow_udf(compute_shard, self._step_type)("key", "tag", "data").alias(
            "result"
        )
        result_df = union_all(parts).groupBy("key").agg(result)
        checkpoint_df, metrics = checkpoint_with_metrics(
            result_df, expr("sum(size(result.sent)) as sent")
        )
        messages_df = self.delivered(checkpoint_df.selectExpr("inline(result.sent)"))
        return Step(
            checkpoint_df,
            checkpoint_df.selectExpr("key", "inline(result.kept)"),
            messages_df,
            metrics["sent"] or 0,
        )

    def rows(
        self,
        compute: Callable[[int, list[MessagePart]], Iterable[Sequence[Any]]],
        schema_ddl: str,
        *parts: DataFrame,
    ) -> DataFrame:
        """Map each shard's ``parts`` to rows; ``compute`` yields batches with one array per output column."""
        shard_by_key = self._shard_of
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def compute_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, shard_parts in zip(batch["key"], batch["parts"]):
                    for columns in compute(
                        shard_by_key[key.as_py()], to_sorted_parts(shard_parts)
                    ):
                        yield pa.record_batch(list(columns), schema=arrow_schema)

        return self.gathered(*parts).mapInArrow(compute_shards, schema_ddl)
