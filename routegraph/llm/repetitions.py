"""Find consecutively repeated passages (runs) in a text and collapse each to a single copy.

Such runs come from looping generators, broken templates and keyword stuffing. Each text is searched
independently (see ``synchronising_sets``), so there is no shuffle and no skew from large sources or duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, struct, when

from routegraph.llm.ragged import to_lists
from routegraph.llm.synchronising_sets import find_runs
from routegraph.llm.tasks import add_columns, text_or_empty
from routegraph.llm.words import TokenizedTexts

MIN_RUN_WORDS = 12

_RUNS_SCHEMA = """
    n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, collapsed string
"""


def _mark_runs_in_batch(texts: pa.Array, min_words: int) -> list:
    words = TokenizedTexts.of(texts, lower=False)
    text_index, start, length, period = find_runs(
        words.hashes(), words.bounds, min_words
    )
    runs = pa.record_batch(
        {"start": start, "length": length, "period": period}
    ).to_struct_array()

    offset = words.bounds[text_index] + start
    n_positions = words.bounds[-1] + 1
    coverage_delta = np.bincount(offset + period, minlength=n_positions) - np.bincount(
        offset + length, minlength=n_positions
    )
    kept_indices = np.flatnonzero(np.cumsum(coverage_delta[:-1]) == 0)
    n_words = np.diff(words.bounds)
    kept_bounds = np.searchsorted(kept_indices, words.bounds)
    runs_per_text = to_lists(
        runs, np.searchsorted(text_index, np.arange(len(words.bounds)))
    )
    return [
        n_words,
        runs_per_text,
        n_words - np.diff(kept_bounds),
        words.joined(kept_indices, kept_bounds),
    ]


def mark_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Detect runs in ``text`` and add the ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` columns.

    Words are split on ASCII whitespace and compared case-sensitively by 64-bit hash. A run
    ``(start, length, period)`` is a maximal periodic span that is at least ``min_words`` words long and at least
    twice its smallest period. Word positions are zero-based. Runs are sorted by start and period, and may
    overlap. ``collapsed`` drops every word after the first period of a run and joins the rest with spaces.

    Texts of any length are searched in full, for all periods. A null or blank text has no runs and collapses
    to the empty string. Rows are processed independently, including duplicates. Existing columns with the same
    names are replaced, and empty input gives empty output.
    """
    return add_columns(
        docs,
        _RUNS_SCHEMA,
        lambda texts: _mark_runs_in_batch(texts, min_words),
        text_or_empty(),
    )


def get_longest_run(runs: Column | str = "runs") -> Column:
    """Return the run with the most words, or null if there are no runs. Ties go to the first run listed."""
    runs = col(runs) if isinstance(runs, str) else runs
    return get(
        runs, array_position(runs["length"], array_max(runs["length"])).cast("int") - 1
    )


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse the runs in each ``text``. Texts without runs, including nulls, are left unchanged."""
    marked = mark_runs(docs.select("text", struct("*").alias("row")), min_words)
    text = when(col("n_dropped") > 0, col("collapsed")).otherwise(col("text"))
    return marked.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
