"""Run NumPy code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routegraph.plans.scratch import checkpoint_with_count, discard

# Small enough that the temporary arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
_FAN_IN, _SUMMED_BYTES = 32, 48 << 20
# Some Python versions freeze a few hundred objects on their own.
_MIN_FROZEN_OBJECTS = 10_000


def iter_slices_by_bytes(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into contiguous slices of at most ``max_bytes`` plus one value."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy use separate allocators and workers are reused across stages, so a worker would
    otherwise retain the sum of both allocators' peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def freeze_imports() -> None:
    """Exclude all objects loaded so far from garbage collection, once per worker process.

    Workers collect garbage after every task, and traversing all loaded modules is a large part of a short task's cost.
    """
    if gc.get_freeze_count() < _MIN_FROZEN_OBJECTS:
        gc.collect()
        gc.freeze()


def _to_record_batch(results: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(result, field.type)
        for result, field in zip(results, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def flat_map_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Slice ``df`` by the byte size of ``text`` and map each slice to any number of rows matching ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices_by_bytes(batch["text"], max_bytes):
                yield _to_record_batch(func(batch[part]), schema)
            release_memory()

    return df.mapInArrow(compute_slices, schema_ddl)


def add_columns(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Sequence[Any]],
    *input_cols: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, without a shuffle.

    ``func`` receives one Arrow array per input column, sliced by the byte size of the first, and returns one
    array or list per output column.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_slices(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[part] for column in columns]
            for part in iter_slices_by_bytes(columns[0], max_bytes)
        )
        batches = [_to_record_batch(func(*part), arrow_schema) for part in parts]
        release_memory()
        return (
            batches[0] if len(batches) == 1 else pa.concat_batches(batches)
        ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    udf = arrow_udf(compute_slices, schema).asNondeterministic()
    struct_col = f"_{uuid4().hex}"
    output_cols = {name: col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, udf(*input_cols))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def add_columns_chunked(
    df: DataFrame, schema_ddl: str, func: Callable[[pa.Array], Iterator[Sequence[Any]]]
) -> DataFrame:
    """Add columns that are too large to hold in memory for a whole batch, without a shuffle.

    ``func`` receives a batch of ``text`` and yields the ``schema_ddl`` columns for consecutive chunks of its rows,
    which are streamed out of the worker one at a time.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    base_df = df.drop(*added_schema.names)
    arrow_schema = to_arrow_schema(added_schema)
    schema = StructType([*base_df.schema, *added_schema])
    text_index = base_df.columns.index("text")

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                _to_record_batch(results, arrow_schema)
                for results in func(batch[text_index])
            ):
                yield pa.record_batch(
                    [*batch[: len(chunk)].columns, *chunk.columns], schema.names
                )
                batch = batch[len(chunk) :]
            release_memory()

    # Use positional column names, since Spark would parse a dot in a name as struct field access.
    return base_df.toDF(*map(str, range(len(base_df.columns)))).mapInArrow(
        compute_chunks, schema
    )


def sum_vectors(vectors: DataFrame, length: int = 1, dtype: str = "f8") -> np.ndarray:
    """Sum the packed vectors in the ``sum`` column, one row per task, by tree aggregation in double precision.

    A larger ``length`` lowers the fan-in, so fewer vectors are combined in one task or on the driver.
    """
    fan_in = min(max(_SUMMED_BYTES // (length * np.dtype(dtype).itemsize), 2), _FAN_IN)

    def sum_group(group: pa.Table) -> np.ndarray:
        return sum(
            np.frombuffer(vector.as_buffer(), dtype).astype(float)
            for vector in group.sort_by("node")["sum"]
        )

    def merge_into_parent(group: pa.Table) -> pa.Table:
        return pa.table(
            {"sum": [sum_group(group).tobytes()], "node": group["parent"][:1]}
        )

    if "node" not in vectors.columns:
        vectors = vectors.withColumn("node", spark_partition_id().cast("long"))
    partial_sums, n_nodes = checkpoint_with_count(vectors)
    if n_nodes > fan_in:
        groups = partial_sums.withColumn("parent", floor(col("node") / fan_in)).groupBy(
            "parent"
        )
        result = sum_vectors(
            groups.applyInArrow(merge_into_parent, "sum binary, node bigint"), length
        )
    else:
        result = sum_group(partial_sums.toArrow()) if n_nodes else np.zeros(0)
    discard(partial_sums)
    return result


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` aliased as ``text``, with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias("text")


class _PickleByValue:
    """Unpickles as the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model so that each Python worker loads it once. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
