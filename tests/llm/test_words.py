"""Tests for tokenization, token hashing, and the helpers that run such code in Spark tasks."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from routegraph.llm.lookups import BloomFilter, find_count_cutoff
from routegraph.llm.tasks import add_columns, iter_slices_by_bytes, sum_vectors
from routegraph.llm.words import LETTERS_AND_DIGITS, NOT_WHITESPACE, TokenizedTexts
from tests.llm.corpora import lowered
from tests.support import create_df, physical_plan

PATTERNS = {
    NOT_WHITESPACE: r"[^\x20\x09-\x0D]+",
    LETTERS_AND_DIGITS: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\x00", "_", " ", "\n", "\x1c", "\x85", "abcdefgh", "12345678"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_match_regex_and_hash_without_collisions(texts, alphabet):
    expected = [re.findall(PATTERNS[alphabet], lowered(text)) for text in texts]
    tokenized = TokenizedTexts.of(
        pa.array(["cut off", *texts], pa.string())[1:], alphabet
    )
    tokens = [
        token.decode()
        for token in tokenized.spelling(np.arange(tokenized.bounds[-1])).to_pylist()
    ]
    assert (tokens, np.diff(tokenized.bounds).tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_slices_cover_all_rows_and_split_by_byte_size():
    values = pa.array(["x" * 4, None, "x" * 50, "x", "x" * 4, "x" * 6, ""])
    assert [
        (chunk.start, chunk.stop) for chunk in iter_slices_by_bytes(values, 10)
    ] == [(0, 3), (3, 6), (6, 7)]
    assert not list(iter_slices_by_bytes(values[:0]))


def test_filter_on_added_column_does_not_recompute_it(spark):
    input_df = create_df(spark, [("ab",), ("c",)], "text string")
    filtered_df = add_columns(
        input_df, "n int", lambda texts: [list(map(len, texts.to_pylist()))], "text"
    ).filter("n > 1")
    assert physical_plan(filtered_df).count("compute_slices(") == 1
    assert [tuple(row) for row in filtered_df.collect()] == [("ab", 2)]


def test_count_cutoff_respects_limit_without_splitting_ties(spark):
    counts_df = create_df(spark, [(9,), (5,), (5,), (1,)], "n bigint")
    assert [find_count_cutoff(counts_df, "n", limit) for limit in (0, 2, 3, 4)] == [
        9,
        5,
        1,
        0,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    matches = BloomFilter.of(keys_df.filter("id < 5000"), "key").may_hold(
        keys_df.toArrow()["key"].to_numpy()
    )
    assert matches[:5000].all() and matches[5000:].mean() < 0.02


def test_sums_vectors_across_multiple_task_groups(spark):
    vectors_df = spark.range(70, numPartitions=70).select(
        lit(np.array([1.0, 0.5]).tobytes()).alias("sum")
    )
    assert sum_vectors(vectors_df).tolist() == [70, 35]
