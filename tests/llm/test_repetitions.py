"""Tests for run detection against a brute-force search over all periods. The repetitive texts are synthetic."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routegraph.llm.ragged import bounds_of
from routegraph.llm.repetitions import collapse_runs, get_longest_run, mark_runs
from routegraph.llm.synchronising_sets import find_runs, build_synchronising_set
from routegraph.llm.words import chain, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    random_text,
    split_on_whitespace,
)
from tests.support import create_df, to_sorted_tuples, rows_by_key, physical_plan


def reference_runs(words, min_words=12):
    """Return ``(start, length, period)`` for each run with its smallest period, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        breaks = np.flatnonzero(
            [True, *(word_ids[period:] != word_ids[:-period]).tolist(), True]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            periods.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def _detect_runs(texts, min_words=12):
    """Return the runs in each string, treating each character as a word."""
    hashes = mix64(np.array([ord(char) for text in texts for char in text], np.uint64))
    runs = find_runs(hashes, bounds_of(list(map(len, texts))), min_words).T.tolist()
    return [
        [tuple(run) for text_index, *run in runs if text_index == i]
        for i in range(len(texts))
    ]


def _repetitive_strings(units):
    """Build a strategy that concatenates full and partial repeats of ``units`` to cover nested and adjacent runs."""
    repeats = st.builds(
        lambda unit, tenths: (unit * 30)[: len(unit) * tenths // 10][:300],
        units,
        st.integers(10, 300),
    )
    return st.lists(repeats, min_size=1, max_size=3).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.recursive(st.text("abc", max_size=7), _repetitive_strings, max_leaves=6),
        max_size=3,
    ),
    st.sampled_from([2, 12]),
)
def test_all_runs_are_found(texts, min_words):
    assert _detect_runs(texts, min_words) == [
        reference_runs(list(text), min_words) for text in texts
    ]


def test_strings_with_many_runs_match_reference():
    fibonacci, previous = "ab", "a"
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    phase_shifted = [
        (unit * 90)[:length] * copies
        for unit in ("ab", "abaab")
        for length in (23, 47, 171)
        for copies in (2, 3)
    ]
    texts = [
        fibonacci,
        thue_morse,
        *phase_shifted,
        "ab" * 70 + "a" + "ab" * 200,
        ("a" * 100 + "b") * 4,
    ]
    assert _detect_runs(texts) == [reference_runs(list(text)) for text in texts]


def test_synchronising_set_satisfies_consistency_density_and_size_bounds():
    passage = np.random.default_rng(0).integers(0, 50, 3000).astype(np.uint64)
    scale = 16
    window_hashes = mix64(np.concatenate([passage, passage]))
    for width in (1, 2, 4, 8):
        window_hashes = chain(window_hashes[:-width], window_hashes[width:])
    positions = build_synchronising_set(
        window_hashes, np.zeros((3, 0), np.int64), scale
    )
    assert list(positions[positions <= 3000 - 2 * scale] + 3000) == list(
        positions[positions >= 3000]
    )
    assert (
        np.diff(positions).max() <= scale
        and len(positions) < 2.2 * len(window_hashes) / scale
    )


@pytest.mark.parametrize(
    ("text", "n_runs"),
    [
        ("a" * 500_000, 1),
        ("abcde" * 100_000, 1),
        (("ab" * 20 + "a") * 9000, 9000 + 8999 * 17 + 1),
    ],
    ids=["one word", "short period", "touching regions"],
)
def test_repetitive_texts_do_not_take_quadratic_time(text, n_runs):
    start_time = time.process_time()
    assert len(_detect_runs([text])[0]) == n_runs
    assert time.process_time() - start_time < 10


def test_mark_runs_handles_edge_cases(spark):
    rng = random.Random(0)
    passage = random_text(rng, 700)
    texts = [
        "ha " * 11,
        "ha\n" * 12,
        "Ha ha " * 6,
        f"é {passage}\t{passage} end",
        "a " * 12 + "b " * 12,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (8, "ha\n" * 12),
        (None, "x y z " * 5),
    ]
    expected = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        runs = reference_runs(words)
        collapsed_words = reference_collapse_runs(words, runs)
        longest_run = max(runs, key=lambda run: run[1], default=None)
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                longest_run,
                len(words) - len(collapsed_words),
                " ".join(collapsed_words),
            )
        )
    marked_df = mark_runs(create_docs_df(spark, rows))
    result_df = marked_df.select(
        "doc_id", "n_words", "runs", get_longest_run(), "n_dropped", "collapsed"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert mark_runs(create_docs_df(spark, [])).isEmpty()
    assert "Exchange" not in physical_plan(
        mark_runs(create_df(spark, [("a",)], "text string"))
    )


def test_collapses_long_runs_and_leaves_other_texts_unchanged(spark):
    passage = random_text(random.Random(1), 150_000, 10**9)
    docs = create_docs_df(
        spark,
        [(1, None), (2, "kept  as\nit is"), (3, f"first {passage}\n{passage} last")],
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert rows_by_key(collapsed_df.drop(*CONFLICTING_COLUMN_NAMES)) == {
        1: None,
        2: "kept  as\nit is",
        3: f"first {passage} last",
    }
