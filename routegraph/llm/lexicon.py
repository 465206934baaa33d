"""Build the symbol vocabulary and class hierarchy of a recurrent language model from corpus counts.

Frequent words get dedicated symbols, up to a target coverage of all occurrences. Any other word, seen or
unseen, maps to the symbol of its suffix. Symbols that occur in similar documents are clustered into a topic,
so that a class is informative even for rare members. Within a topic, frequent symbols get small classes
and rare ones large classes, which minimizes the expected cost per token (G. Zweig and K. Makarychev,
"Speed Regularization and Optimality in Word Classing", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from routegraph.llm.gru import END
from routegraph.llm.lookups import LookupTable, find_count_cutoff
from routegraph.llm.ragged import from_binaries, to_binaries
from routegraph.llm.tasks import (
    add_columns,
    flat_map_batches,
    broadcast_model,
    iter_slices_by_bytes,
    sum_vectors,
)
from routegraph.llm.words import TokenizedTexts, mix64
from routegraph.plans.scratch import spill

# Additive smoothing: this pseudocount is added to every count, including the zero count of an unseen word.
SMOOTHING = 0.1

_N_ENDINGS, _ENDING_BYTES = 1024, 3
_COUNT_SLICE_BYTES = 16 << 20
_CONTEXT_SIZE, _CLUSTERING_STEPS = 8, 12
# Each class also has a fixed overhead per window, so classes are this many times the theoretically optimal size.
_CLASS_SIZE_FACTOR = 3


@dataclass(frozen=True)
class Lexicon:
    """The broadcast ``words`` with their count ``n``, the symbol of each word and suffix, and each symbol's count."""

    words: LookupTable
    word_symbols: np.ndarray
    ending_symbols: np.ndarray
    symbol_counts: np.ndarray

    def read(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the words, their hashes, their rows in ``words``, and the token symbols."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes().view(np.int64)
        rows = self.words.rows_of(hashes)
        symbols = self.word_symbols.take(rows)
        missing = np.flatnonzero(rows < 0)
        symbols[missing] = self.ending_symbols[_hash_suffixes(words, missing)]
        return words, hashes, rows, np.insert(symbols, words.bounds[1:], END)

    def renumbered(self, symbol_mapping: np.ndarray) -> Lexicon:
        """Return a copy with symbol ``i`` remapped to ``symbol_mapping[i]``."""
        counts = self.symbol_counts[np.argsort(symbol_mapping)]
        return Lexicon(
            self.words,
            symbol_mapping[self.word_symbols],
            symbol_mapping[self.ending_symbols],
            counts,
        )


def _hash_suffixes(words: TokenizedTexts, indices: np.ndarray | slice) -> np.ndarray:
    """Hash the trailing bytes of the words at ``indices`` into ``_N_ENDINGS`` buckets."""
    starts = words.edges[::2][indices]
    ends = words.edges[1::2][indices]
    suffixes = np.zeros(len(ends), np.uint64)
    for offset in range(_ENDING_BYTES, 0, -1):
        suffixes = suffixes << 8 | words.data[np.maximum(ends - offset, starts)]
    return (mix64(suffixes) & (_N_ENDINGS - 1)).astype(np.int16)


def _count_words_in_slice(rows: pa.RecordBatch) -> list[np.ndarray]:
    tokenized = (
        TokenizedTexts.of(rows["text"][span])
        for span in iter_slices_by_bytes(rows["text"])
    )
    hashed = (
        (words.hashes(), _hash_suffixes(words, slice(None))) for words in tokenized
    )
    hashes, suffixes = map(np.concatenate, zip(*hashed))
    codes, unique_hashes = pd.factorize(
        hashes.view(np.int64), size_hint=len(hashes) // 8
    )
    word_suffixes = np.zeros(len(unique_hashes), np.int16)
    word_suffixes[codes] = suffixes
    return [unique_hashes, word_suffixes, np.bincount(codes)]


def count_words(texts: DataFrame) -> DataFrame:
    """Count the words in the ``text`` column and return ``(word, ending, n)`` as a spilled DataFrame."""
    counts = flat_map_batches(
        texts,
        "word bigint, ending smallint, n bigint",
        _count_words_in_slice,
        _COUNT_SLICE_BYTES,
    )
    return spill(
        counts.groupBy("word").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        )
    )


def _find_coverage_cutoff(counts: DataFrame, coverage: float) -> tuple[int, int]:
    """Return the number of words needed to reach ``coverage`` of all occurrences, and the count they all exceed."""
    histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
    remaining = coverage * sum(n * words_with_n for n, words_with_n in histogram)
    n_words = 0
    for n, words_with_n in histogram:
        if remaining <= 0 or n == 1:
            return n_words, n
        remaining = remaining - n * words_with_n
        n_words = n_words + words_with_n
    return n_words, 0


def build_lexicon(
    counts: DataFrame,
    n_documents: int,
    coverage: float,
    max_words: int,
    max_broadcast: int,
) -> tuple[Lexicon, DataFrame]:
    """Return the lexicon and the ``(word, n)`` counts of the words left out of it.

    The lexicon holds every word with a dedicated symbol, plus further words up to a total of ``max_broadcast``.
    """
    n_dedicated, cutoff = _find_coverage_cutoff(counts, coverage)
    if n_dedicated > max_words:
        raise ValueError(
            f"A coverage of {coverage} takes {n_dedicated} words, over {max_words}; lower it or raise max_words"
        )
    is_frequent = col("n") > min(cutoff, find_count_cutoff(counts, "n", max_broadcast))
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    suffix_counts = (
        counts.where(col("n") <= cutoff)
        .groupBy("ending")
        .agg(F.sum("n") + SMOOTHING * count("*"))
        .toArrow()
    )

    symbol_counts = SMOOTHING + np.concatenate(
        [[n_documents], np.zeros(_N_ENDINGS), frequent["n"][:n_dedicated].to_numpy()]
    )
    symbol_counts[1 + suffix_counts[0].to_numpy()] += suffix_counts[1].to_numpy()
    # The last entry corresponds to the lookup table's sentinel row for missing words.
    symbols = np.concatenate(
        [
            1 + _N_ENDINGS + np.arange(n_dedicated),
            1 + frequent["ending"][n_dedicated:].to_numpy(),
            [END],
        ]
    )
    symbols = symbols.astype(np.min_scalar_type(len(symbol_counts)))
    lexicon = Lexicon(
        LookupTable(frequent.select(["word", "n"])),
        symbols,
        1 + np.arange(_N_ENDINGS),
        symbol_counts,
    )
    return lexicon, counts.where(~is_frequent).select("word", "n")


def pack_symbols(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Spill each text's packed ``symbols`` and a pseudo-random hash ``lot``, to avoid tokenizing it again."""
    lexicon_broadcast = broadcast_model(texts.sparkSession, lexicon)

    def pack_batch(text_batch: pa.Array) -> list[pa.Array]:
        words, _, _, symbols = lexicon_broadcast.value.read(text_batch)
        return [to_binaries(symbols, words.bounds + np.arange(len(words.bounds)))]

    packed = add_columns(texts, "symbols binary", pack_batch, "text")
    packed = spill(packed.select("symbols", xxhash64("symbols").alias("lot")))
    lexicon_broadcast.destroy()
    return packed


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12)


def compute_context_vectors(packed: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Embed each symbol as the mean direction of its documents, using a random projection of their symbol counts."""
    dtype = lexicon.word_symbols.dtype
    shape = (_CONTEXT_SIZE, len(lexicon.symbol_counts))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = np.random.default_rng(0).standard_normal(shape[::-1], "f4")
        totals = np.zeros(shape, "f4")
        for packed_symbols in (
            batch["symbols"][span]
            for batch in batches
            for span in iter_slices_by_bytes(batch["symbols"])
        ):
            symbols, bounds = (
                array.astype(np.intp) for array in from_binaries(packed_symbols, dtype)
            )
            doc_vectors = _normalize_rows(
                np.add.reduceat(projection.take(symbols, axis=0), bounds[:-1])
            )
            for total, doc_values in zip(totals, doc_vectors.T):
                np.add.at(total, symbols, doc_values.repeat(np.diff(bounds)))
        yield pa.record_batch({"sum": [totals.tobytes()]})

    totals = sum_vectors(
        packed.mapInArrow(sum_partition, "sum binary"), shape[0] * shape[1], "f4"
    )
    return _normalize_rows(np.resize(totals, shape).T)


def _cluster_topics(
    contexts: np.ndarray, weights: np.ndarray, n_topics: int
) -> np.ndarray:
    """Assign each context vector to a topic using weighted spherical k-means."""
    centroids = np.random.default_rng(0).choice(
        contexts, n_topics, p=weights / weights.sum()
    )
    for _ in range(_CLUSTERING_STEPS):
        topics = (contexts @ centroids.T).argmax(axis=1)
        centroids = _normalize_rows(
            np.column_stack(
                [np.bincount(topics, weights * axis, n_topics) for axis in contexts.T]
            )
        )
    return topics


def _assign_buckets(groups: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Split sorted ``groups`` into buckets whose ``sizes`` sum to about 1, and return each element's bucket id."""
    return np.unique(groups + np.cumsum(sizes).astype(int), return_inverse=True)[1]


def build_class_hierarchy(
    counts: np.ndarray, contexts: np.ndarray, n_topics: int
) -> tuple[np.ndarray, list[list[int]]]:
    """Return the symbols sorted by band and class, and the fan-outs of the root, bands and classes.

    Each topic is split into bands of similar frequency, and each band into classes, so that a token sees
    roughly the same fan-out at each of the three levels. ``END`` is alone in the first band.
    """
    topics = _cluster_topics(contexts, np.sqrt(counts), n_topics) + 1
    topics[END] = 0
    order = np.lexsort((-counts, topics))
    frequencies = counts[order] / counts.sum()
    bands = _assign_buckets(topics[order], frequencies ** (2 / 3))
    classes = _assign_buckets(
        bands,
        np.sqrt(frequencies / np.bincount(bands, frequencies)[bands])
        / _CLASS_SIZE_FACTOR,
    )
    band_sizes = np.bincount(bands[np.unique(classes, return_index=True)[1]])
    return order, [
        [len(band_sizes)],
        band_sizes.tolist(),
        np.bincount(classes).tolist(),
    ]
