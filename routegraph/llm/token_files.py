"""Store a corpus's token ids as a single Huffman-coded stream, ordered by ``doc_id``.

A store is a directory of two Parquet tables, so Spark can commit it safely to any file system:

``code (id, bits)``
    The code length of every token id in the corpus. The canonical code is derived from these lengths.
``blocks (part, offset, n_tokens, doc_ids, doc_lengths, stride, checkpoints, payload, crc32)``
    Independently decodable blocks of whole documents. The stream consists of the blocks ordered by
    ``part`` and ``offset``, the number of tokens before the block in its partition. Documents are
    byte-aligned in ``payload``, which is checksummed by ``crc32``. ``checkpoints`` holds the bit offsets
    of each document's first token and of every ``stride``-th token after it.

Documents are encoded before sorting, so the shuffle moves no more bytes than the store holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import IntegralType
from pyspark.sql.pandas.types import from_arrow_schema

from routegraph.llm.bpe import ID_TYPE, count_packed_tokens
from routegraph.llm.huffman import CanonicalCode, compute_limited_code_lengths
from routegraph.llm.ragged import bounds_of, from_binaries, to_binaries
from routegraph.llm.tasks import add_columns, broadcast_model, iter_slices_by_bytes
from routegraph.plans.scratch import discard, spill
from routegraph.sources.tables import raise_if_exists

CODE_BITS = 18
BLOCK_BYTES = 1 << 18
CHECKPOINT_TOKENS = 128

_CODE_SCHEMA = "id bigint, bits int"
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "stride": pa.int32(),
        "checkpoints": pa.list_(pa.int64()),
        "payload": pa.binary(),
        "crc32": pa.int64(),
    }
)


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["ids"]):
            counts = np.bincount(
                from_binaries(batch["ids"][row_slice], id_type)[0],
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
    yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})


def _collect_array_by_id(df: DataFrame) -> np.ndarray:
    """Collect ``(id, value)`` rows, at most one per vocabulary entry, into a dense array indexed by id."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Pack the Huffman-coded documents of one partition into blocks."""
    partition_id, offset = TaskContext.get().partitionId(), 0
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_slices_by_bytes(batch["payload"], block_bytes)
    ):
        payload, byte_offsets = from_binaries(docs["payload"])
        doc_checkpoints, doc_lengths = docs["checkpoints"], docs["n_tokens"].to_numpy()
        checkpoints = doc_checkpoints.flatten().to_numpy() + 8 * np.repeat(
            byte_offsets[:-1], doc_checkpoints.value_lengths()
        )
        fields = (
            docs["doc_id"].to_pylist(),
            doc_lengths,
            stride,
            checkpoints,
            payload.tobytes(),
            crc32(payload),
        )
        yield pa.record_batch(
            [[value] for value in (partition_id, offset, doc_lengths.sum(), *fields)],
            _BLOCK_SCHEMA,
        )
        offset += doc_lengths.sum()


def write_token_files(
    encoded: DataFrame,
    path: str,
    end_id: int,
    id_type: str = ID_TYPE,
    code_bits: int = CODE_BITS,
    block_bytes: int = BLOCK_BYTES,
    stride: int = CHECKPOINT_TOKENS,
) -> None:
    """Write ``(doc_id, ids)``, packed as ``id_type`` by ``encode_texts``, appending ``end_id`` to each document.

    The Huffman code is built from corpus-wide token counts, with codewords limited to ``code_bits`` bits.
    Blocks are roughly ``block_bytes`` in size, or larger to fit a long document. ``path`` must not exist.

    Every row is written, including duplicates. Null ``ids`` are stored as just ``end_id``, a null ``doc_id``
    sorts first, and ties on ``doc_id`` are broken by the checksum of ``ids``. Empty input produces an empty
    store, and other columns are ignored. ``doc_id`` is stored as a 64-bit integer; a non-integer column
    raises ``TypeError``.
    """
    spark = encoded.sparkSession
    if not isinstance(encoded.schema["doc_id"].dataType, IntegralType):
        raise TypeError("doc_id must be an integer column")
    raise_if_exists(spark, path)
    ids = concat(coalesce("ids", lit(b"")), lit(np.array(end_id, id_type).tobytes()))
    terminated = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    terminated = spill(
        terminated.withColumns(
            {"tie": F.crc32("ids"), "n_tokens": count_packed_tokens(id_type)}
        )
    )

    counts = terminated.select("ids").mapInArrow(
        lambda batches: _count_ids(batches, id_type), "id bigint, n bigint"
    )
    code_lengths = compute_limited_code_lengths(
        _collect_array_by_id(counts.groupBy("id").sum("n")), code_bits
    )
    code_table = pa.table(
        {
            "id": np.flatnonzero(code_lengths),
            "bits": code_lengths[code_lengths > 0].astype(np.int32),
        }
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")

    code_bc = broadcast_model(spark, CanonicalCode(code_lengths))
    compressed = add_columns(
        terminated,
        "payload binary, checkpoints array<bigint>",
        lambda packed: code_bc.value.encode(*from_binaries(packed, id_type), stride),
        "ids",
    )
    # A unique row id spreads duplicates across partitions; materializing it keeps it stable across retries.
    compressed = spill(
        compressed.drop("ids").withColumn("arrival", monotonically_increasing_id())
    )
    discard(terminated)
    ordered = compressed.orderBy("doc_id", "tie", "arrival")
    blocks = ordered.mapInArrow(
        lambda batches: _blocks(batches, block_bytes, stride),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks.write.parquet(f"{path}/blocks")
    discard(compressed)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document, including its end token.

    ``ids`` are packed as 32-bit integers, and ``start`` is the document's token offset in the stream.
    A corrupt block fails the job.
    """
    code_lengths = _collect_array_by_id(
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code")
    )
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{path}/blocks"
    )
    # Collects only one row per task that wrote the store.
    partition_sizes = dict(sorted(blocks.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    decoder_bc = broadcast_model(
        spark, (CanonicalCode(code_lengths.astype(np.uint8)), partition_offsets)
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, offsets = decoder_bc.value
        for block in (row for batch in batches for row in batch.to_struct_array()):
            start = offsets[block["part"].as_py()] + block["offset"].as_py()
            payload = block["payload"].as_py()
            stride = block["stride"].as_py()
            if crc32(payload) != block["crc32"].as_py():
                raise ValueError(f"The block at token {start} of {path} is damaged")
            doc_lengths, checkpoints = (
                block[name].values.to_numpy() for name in ("doc_lengths", "checkpoints")
            )
            # Each document is decoded in whole strides, so skip the extra tokens past its end.
            doc_starts = stride * bounds_of(-(-doc_lengths // stride))[:-1]
            boundaries = np.column_stack([doc_starts, doc_starts + doc_lengths]).ravel()
            ids = to_binaries(code.decode(payload, checkpoints, stride), boundaries)[
                ::2
            ].cast(pa.binary())
            columns = [
                block["doc_ids"].values,
                start + bounds_of(doc_lengths)[:-1],
                doc_lengths,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
