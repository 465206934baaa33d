"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routegraph.llm import wu_manber
from routegraph.llm.decontamination import drop_contaminated, mark_contamination
from routegraph.llm.words import TokenizedTexts
from routegraph.llm.wu_manber import PatternSet
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, lowered, random_text
from tests.support import create_df, to_sorted_tuples, physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
SENTENCES = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=300)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def _expected_contamination(text, items, window_size):
    words = _words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = _words(item)
        width = min(window_size, len(item))
        windows = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    SENTENCES.filter(lambda words: len(words) >= 6),
    st.lists(SENTENCES, max_size=3),
    st.integers(1, 6),
)
def test_wu_manber_finds_every_occurrence(source, texts, length):
    starts = np.arange(0, len(source) - length + 1, 4)
    patterns = PatternSet(
        TokenizedTexts.of(pa.array([" ".join(source)])), starts, length
    )
    words = TokenizedTexts.of(pa.array(map(" ".join, texts), pa.string()))
    pattern_words = [source[start : start + length] for start in starts]
    expected = [
        offset + start
        for offset, text in zip(words.bounds, texts)
        for start in range(len(text))
        if text[start : start + length] in pattern_words
    ]
    assert sorted(patterns.find(words, words.hashes())[0]) == expected


def test_wu_manber_skips_most_positions_in_clean_text(monkeypatch):
    rng = random.Random(0)
    probe_counts = []
    block_hashes = wu_manber._block_hashes
    patterns = PatternSet(
        TokenizedTexts.of(pa.array([random_text(rng, 500)])), np.arange(491), 10
    )
    words = TokenizedTexts.of(pa.array([random_text(rng, 20_000)]))

    def block_hashes_spy(hashes, starts, n_words):
        probe_counts.append(len(starts))
        return block_hashes(hashes, starts, n_words)

    monkeypatch.setattr(wu_manber, "_block_hashes", block_hashes_spy)
    assert len(patterns.find(words, words.hashes())[0]) == 0
    assert sum(probe_counts) < 20_000 / 6


@pytest.mark.parametrize(
    "max_block_bytes", [1 << 20, 300], ids=["one block", "several blocks"]
)
def test_mark_contamination_matches_brute_force(spark, max_block_bytes):
    rng = random.Random(1)
    long_item = random_text(rng, 40)
    other_item = random_text(rng, 25)
    items = [
        (2, long_item),
        (10, long_item),
        (2, other_item),
        (None, random_text(rng, 12)),
        (5, "Ünï CODE"),
        (6, None),
        (7, "?"),
    ]
    nine_words, ten_words = (" ".join(long_item.split()[3 : 3 + n]) for n in (9, 10))
    texts = [
        nine_words,
        ten_words,
        ten_words.upper().replace(" ", " -- "),
        f"{ten_words} {other_item}",
        f"{nine_words} x {nine_words}",
        items[3][1],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 150_000)} {long_item}",
        *ten_words.split(" ", 1),
    ]
    rows = [*enumerate(texts), (1, ten_words), (1, nine_words), (None, long_item)]
    benchmark = create_df(spark, items + items[:2], ITEM_SCHEMA)
    marked = mark_contamination(
        create_docs_df(spark, rows), benchmark, max_block_bytes=max_block_bytes
    )
    assert to_sorted_tuples(
        marked.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    ) == to_sorted_tuples(
        (doc_id, *_expected_contamination(text, items, 10)) for doc_id, text in rows
    )


def test_hit_spans_report_word_and_character_offsets(spark):
    text = "é🚚: Two, short; WORDS and two short words"
    marked = mark_contamination(
        create_docs_df(spark, [(1, text)]),
        create_df(spark, [(1, "two short words")], ITEM_SCHEMA),
    )
    spans = [
        (span.first_word, span.n_words, text[span.start : span.end])
        for span in marked.first().hit_spans
    ]
    assert spans == [(1, 3, "Two, short; WORDS"), (5, 3, "two short words")]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs = create_docs_df(
        spark, [(1, "a b c"), (1, "b a"), (None, None), (2, "c"), (2, "c")]
    )
    benchmark = create_df(spark, [(1, "A, B")], ITEM_SCHEMA)
    assert to_sorted_tuples(drop_contaminated(docs, benchmark)) == to_sorted_tuples(
        docs.filter("not text <=> 'a b c'")
    )
    assert to_sorted_tuples(
        drop_contaminated(docs, benchmark.limit(0))
    ) == to_sorted_tuples(docs)
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
    assert "Exchange" not in physical_plan(
        drop_contaminated(create_df(spark, [("a",)], "text string"), benchmark)
    )
