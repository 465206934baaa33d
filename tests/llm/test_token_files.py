"""Tests for Huffman codes against exhaustive search, and for token store round trips."""

from itertools import accumulate, combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from routegraph.llm.huffman import CanonicalCode, compute_limited_code_lengths
from routegraph.llm.token_files import read_token_files, write_token_files
from tests.support import create_df

SCHEMA = "doc_id bigint, ids binary"


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 3, 8, 21, 500]), min_size=1, max_size=8),
    st.integers(3, 5),
)
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = compute_limited_code_lengths(np.array(counts), max_bits).astype(int)
    nonzero_counts = sorted(filter(None, counts), reverse=True)
    choices = combinations_with_replacement(range(1, max_bits + 1), len(nonzero_counts))
    min_cost = min(
        np.dot(choice, nonzero_counts)
        for choice in choices
        if sum(0.5**bits for bits in choice) <= 1
    )
    assert np.dot(lengths, counts) == min_cost
    assert lengths.max() <= max_bits and sum(0.5 ** lengths[lengths > 0]) <= 1
    assert list(lengths > 0) == [count > 0 for count in counts]


def test_codewords_are_ordered_by_length_and_symbol():
    code = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8))
    payloads, checkpoints = code.encode(
        np.array([0, 1, 3, 4, 3]), np.array([0, 4, 5]), 2
    )
    assert payloads.to_pylist() == [
        bytes([0b10_0_110_11, 0b1_0000000]),
        bytes([0b110_00000]),
    ]
    assert checkpoints.to_pylist() == [[0, 3], [0]]


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=200),
    st.sampled_from([5, 9, 18]),
    st.integers(1, 9),
)
def test_decodes_from_any_checkpoint(symbols, max_bits, stride):
    code = CanonicalCode(compute_limited_code_lengths(2 ** np.arange(30), max_bits))
    (payload,), (offsets,) = code.encode(
        np.array(symbols), np.array([0, len(symbols)]), stride
    )
    bits = payload.as_py()
    checkpoints = offsets.values.to_numpy()
    assert code.decode(bits, checkpoints, stride)[: len(symbols)].tolist() == symbols
    tail_symbols = symbols[(len(checkpoints) - 1) * stride :]
    assert (
        code.decode(bits, checkpoints[-1:], stride)[: len(tail_symbols)].tolist()
        == tail_symbols
    )


def _pack_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_store_round_trips_all_rows_in_order(spark, tmp_path):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (int(n), _pack_ids(rng.zipf(1.3, n % 50) % 70_000))
        for n in rng.permutation(300)
    ]
    rows += [
        (None, _pack_ids([5])),
        (7, None),
        (-(2**63), _pack_ids([1] * 300_000)),
        *[(9, _pack_ids([4, 4]))] * 200,
    ]
    encoded_df = create_df(session, rows, SCHEMA).withColumns(
        dict.fromkeys(["tie", "part", "start"], lit("theirs"))
    )
    write_token_files(
        encoded_df,
        str(tmp_path / "store"),
        end_id=3,
        code_bits=12,
        block_bytes=500,
        stride=16,
    )

    rows_with_eos = [(doc_id, (ids or b"") + _pack_ids([3])) for doc_id, ids in rows]
    rows_with_eos.sort(key=lambda row: (row[0] is not None, row[0], crc32(row[1])))
    starts = accumulate((len(ids) // 4 for _, ids in rows_with_eos), initial=0)
    actual = (
        read_token_files(session, str(tmp_path / "store")).orderBy("start").collect()
    )
    assert list(map(tuple, actual)) == [
        (n, start, len(ids) // 4, ids) for (n, ids), start in zip(rows_with_eos, starts)
    ]

    blocks = session.read.parquet(str(tmp_path / "store" / "blocks")).collect()
    assert len(blocks) > len({block.part for block in blocks}) > 4
    assert (
        sum(len(block.payload) for block in blocks)
        < sum(block.n_tokens for block in blocks) / 4
    )
    with pytest.raises(FileExistsError):
        write_token_files(encoded_df, str(tmp_path / "store"), end_id=3)


@pytest.mark.parametrize(
    "rows", [[], [(1, b""), (2, None)]], ids=["no rows", "a single symbol"]
)
def test_store_round_trips_empty_inputs(spark, tmp_path, rows):
    write_token_files(create_df(spark, rows, SCHEMA), str(tmp_path / "store"), end_id=0)
    actual = sorted(
        map(tuple, read_token_files(spark, str(tmp_path / "store")).collect())
    )
    assert actual == [(doc_id, doc_id - 1, 1, _pack_ids([0])) for doc_id, _ in rows]


def test_detects_corrupted_block(spark, tmp_path):
    write_token_files(
        create_df(spark, [(1, _pack_ids([1, 2, 3, 4]))], SCHEMA),
        str(tmp_path / "store"),
        end_id=0,
    )
    spark.read.parquet(str(tmp_path / "store/code")).write.parquet(
        str(tmp_path / "copy/code")
    )
    # The payload is deliberately corrupted for the test.
    corrupted_df = spark.read.parquet(str(tmp_path / "store/blocks")).withColumn(
        "payload", lit(b"\x00\x00")
    )
    corrupted_df.write.parquet(str(tmp_path / "copy/blocks"))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path / "copy")).collect()


def test_rejects_non_integer_doc_ids(spark, tmp_path):
    with pytest.raises(TypeError, match="doc_id"):
        write_token_files(
            create_df(spark, [("007", b"")], "doc_id string, ids binary"),
            str(tmp_path / "tokens"),
            0,
        )
