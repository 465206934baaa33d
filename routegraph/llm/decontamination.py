"""Detect benchmark passages in a corpus to keep evaluation data out of the training set.

The benchmark is broadcast in size-limited blocks and the documents are never shuffled, so
duplicates, skewed sources and frequently matched passages add no extra cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from routegraph.llm.ragged import parent_indices_at, concat_ranges, to_lists
from routegraph.llm.tasks import add_columns, broadcast_model, text_or_empty
from routegraph.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from routegraph.llm.wu_manber import PatternSet
from routegraph.plans.ordering import running_total
from routegraph.plans.scratch import checkpoint, discard

WINDOW_WORDS = 10
# The search index is about 12 times the size of the items it is built from.
MAX_BLOCK_BYTES = 8 << 20

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)


class _BenchmarkIndex:
    """Word n-gram index over one block of benchmark items ``(item_id, text)``."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        words = TokenizedTexts.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, ngram_size)
        self._pattern_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.bounds[item_indices], word_counts[item_indices] - length + 1
            )
            self._pattern_sets.append(PatternSet(words, starts, length))

    def search(
        self, texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> tuple:
        """Return the word counts of ``texts``, and ``spans`` and ``item_ids`` updated with this block's matches."""
        words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
        hashes = words.hashes()
        prev_spans = spans.flatten()
        starts = [
            words.bounds[spans.value_parent_indices()]
            + prev_spans.field("first_word").to_numpy()
        ]
        ends = [starts[0] + prev_spans.field("n_words").to_numpy()]
        doc_indices = [item_ids.value_parent_indices().to_numpy()]
        ids = [item_ids.flatten()]
        for pattern_set in self._pattern_sets:
            positions, patterns = pattern_set.find(words, hashes)
            starts.append(positions)
            ends.append(positions + pattern_set.length)
            match_keys = np.unique(
                parent_indices_at(words.bounds, positions) << 32 | patterns
            )
            items, n_items = pattern_set.sources(match_keys & 0xFFFFFFFF)
            match_keys = np.unique(np.repeat(match_keys >> 32, n_items) << 32 | items)
            doc_indices.append(match_keys >> 32)
            ids.append(self._ids.take(match_keys & 0xFFFFFFFF))

        doc_indices = np.concatenate(doc_indices)
        order = np.argsort(doc_indices)
        bounds = np.searchsorted(doc_indices[order], np.arange(len(texts) + 1))
        merged_spans = _merge_overlapping_spans(
            words, np.concatenate(starts), np.concatenate(ends)
        )
        return (
            np.diff(words.bounds),
            merged_spans,
            to_lists(pa.concat_arrays(ids).take(order), bounds),
        )


def _merge_overlapping_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping word spans and return their word and character offsets within each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = starts >= np.append(0, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    text_indices = parent_indices_at(words.bounds, starts)
    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_offsets = to_char_offsets(words.text_starts[text_indices])
    fields = {
        "first_word": starts - words.bounds[text_indices],
        "n_words": ends - starts,
        "start": to_char_offsets(words.edges[2 * starts]) - text_offsets,
        "end": to_char_offsets(words.edges[2 * ends - 1]) - text_offsets,
    }
    return to_lists(
        pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, words.bounds)
    )


def _search_benchmark_block(
    marked: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    broadcast_index = broadcast_model(
        marked.sparkSession, _BenchmarkIndex(items.toArrow(), ngram_size)
    )
    schema = f"n_words bigint, hit_spans {_SPANS_SCHEMA}, item_ids {marked.schema['item_ids'].dataType.simpleString()}"
    return add_columns(
        marked,
        schema,
        lambda *columns: broadcast_index.value.search(*columns),
        text_or_empty(),
        "hit_spans",
        "item_ids",
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Mark spans of ``docs.text`` that match a word n-gram of a benchmark item ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    with fewer than ``ngram_size`` words is matched as a whole. A benchmark larger than
    ``max_block_bytes`` is split into blocks, each requiring one pass over ``docs``.

    Adds or replaces these columns:

    - ``n_words``: the number of words in the text.
    - ``hit_spans``: the merged matches, as zero-based word ranges (``first_word``, ``n_words``) and
      character ranges (``start``, ``end``).
    - ``item_ids``: the sorted, distinct ids of the matching items.
    - ``n_hit``: the number of words covered by the spans.
    - ``contaminated``: whether there is any match.

    Rows are marked independently, including duplicates. Null or empty text has no words, and an item
    without words or an empty benchmark matches nothing. An item with a null id still produces spans
    but is omitted from ``item_ids``.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", text_or_empty()).distinct()
    sized_items = items.withColumn("size", octet_length("text") + 8)
    block = floor((col("running_total") - col("size")) / max_block_bytes)
    items = running_total(sized_items, "size", "item_id").select(
        "item_id", "text", block.alias("block")
    )
    first_block, *other_blocks = sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]

    empty_ids = array().cast(
        f"array<{items.schema['item_id'].dataType.simpleString()}>"
    )
    marked = docs.withColumns(
        {"hit_spans": array().cast(_SPANS_SCHEMA), "item_ids": empty_ids}
    )
    marked = _search_benchmark_block(
        marked, items.filter(col("block") == first_block), ngram_size
    )
    checkpointed = None
    for block_id in other_blocks:
        # Checkpointing ends the task, so no executor holds two blocks at once.
        prev_checkpoint = checkpointed
        checkpointed = checkpoint(marked)
        if prev_checkpoint is not None:
            discard(prev_checkpoint)
        marked = _search_benchmark_block(
            checkpointed, items.filter(col("block") == block_id), ngram_size
        )

    n_hit = aggregate(
        "hit_spans", lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )
    return marked.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": size("hit_spans") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``mark_contamination``, leaving the rest unchanged."""
    marked = mark_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, ngram_size
    )
    return marked.filter(~col("contaminated")).select("row.*")
