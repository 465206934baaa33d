"""Exact top-k BM25 retrieval over a corpus for a set of query items, using integer arithmetic.

Items are broadcast in size-bounded blocks. Document texts are read once per block and never shuffled: each becomes
a sparse vector over the block's terms, and every task searches its own vectors (``dual_tree``). A first wave over
a sample of the corpus sets the score thresholds, so that later tasks can prune from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    monotonically_increasing_id,
    octet_length,
)

from routegraph.llm.dual_tree import DualTreeSearch, VectorTree, SparseVectors
from routegraph.llm.lookups import LookupTable
from routegraph.llm.ragged import from_binaries, parent_indices, to_binaries
from routegraph.llm.tasks import (
    add_columns,
    release_memory,
    broadcast_model,
    iter_slices_by_bytes,
    sum_vectors,
    text_or_empty,
)
from routegraph.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from routegraph.plans.joins import union_all
from routegraph.plans.ordering import running_total, top_k_per_group
from routegraph.plans.scratch import checkpoint, discard, spill

MAX_BLOCK_BYTES = 2 << 20
# The first wave samples one in this many documents.
_FIRST_WAVE = 16
# Approximate size of the packed vectors used to build each document tree.
_TREE_BYTES = 4 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring with integer parameters: k1 in tenths and b in percent.

    N is the number of documents, L their total length in terms, df a term's document frequency, n a document's
    length and tf the term's frequency in it. Each occurrence of a term in an item adds the term's weight times
    its impact to the document's score.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be 0 to 100 percent")

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weights ``floor(1000 ln((2N + 2) / (2df + 1)))``, which are never negative."""
        return np.array(
            [
                floor(1000 * log((2 * n_docs + 2) / (2 * n + 1)))
                for n in doc_freqs.tolist()
            ],
            np.int64,
        )

    def impacts(
        self, counts: SparseVectors, lengths: list[int], n_docs: int, n_terms: int
    ) -> SparseVectors:
        """Return the term impacts ``10^9 tf div (1000 tf + k1 m)``, where ``m = 100 - b + (b n N div L)``."""
        norms = [
            100 - self.b_percent + self.b_percent * length * n_docs // n_terms
            for length in lengths
        ]
        damping = self.k1_tenths * np.repeat(norms, np.diff(counts.bounds))
        return SparseVectors(
            counts.terms,
            10**9 * counts.values // (1000 * counts.values + damping),
            counts.bounds,
        )


def _count_terms(tokens: TokenizedTexts, vocabulary: LookupTable) -> SparseVectors:
    """Return each text's term frequencies over the vocabulary."""
    term_ids = vocabulary.rows_of(tokens.hashes())
    pairs, counts = np.unique(
        (parent_indices(tokens.bounds) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return SparseVectors(
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(tokens.bounds))),
    )


def _count_document_terms(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Spill ``(doc_id, length, counts, wave)`` for documents with terms; ``counts`` packs ``(term, tf)`` pairs."""

    def vectorize(texts: pa.Array) -> list:
        tokens = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
        counts = _count_terms(tokens, vocabulary.value)
        return [
            np.diff(tokens.bounds),
            to_binaries(counts.terms << 32 | counts.values, counts.bounds),
        ]

    doc_vectors = add_columns(
        docs.select("doc_id", text_or_empty()),
        "length bigint, counts binary",
        vectorize,
        "text",
    )
    wave = (monotonically_increasing_id() % _FIRST_WAVE > 0).cast("int")
    return spill(doc_vectors.drop("text").filter("length > 0").withColumn("wave", wave))


def _compute_corpus_stats(
    doc_vectors: DataFrame, vocab_size: int
) -> tuple[np.ndarray, int, int]:
    """Return each term's document frequency, the document count N and the total term count L."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size + 2)
        for batch in batches:
            totals[:-2] += np.bincount(
                from_binaries(batch["counts"], "i8")[0] >> 32, minlength=vocab_size
            )
            totals[-2:] += batch.num_rows, batch["length"].to_numpy().sum()
        yield pa.record_batch({"sum": [totals.tobytes()]})

    totals = sum_vectors(
        doc_vectors.select("length", "counts").mapInArrow(
            aggregate_partition, "sum binary"
        )
    )
    totals = np.resize(totals, vocab_size + 2).astype(np.int64)
    return totals[:-2], *totals[-2:].tolist()


class _BlockRanker:
    """Ranks documents against a tree of one block's items, with terms renumbered by descending document frequency."""

    def __init__(
        self,
        items: SparseVectors,
        bm25: Bm25,
        doc_freqs: np.ndarray,
        n_docs: int,
        n_terms: int,
    ) -> None:
        self._bm25, self._totals = bm25, (n_docs, n_terms)
        self._numbers = np.argsort(np.argsort(-doc_freqs, kind="stable"))
        item_weights = items.values * bm25.weights(doc_freqs, n_docs)[items.terms]
        self._tree = VectorTree(
            SparseVectors(self._numbers[items.terms], item_weights, items.bounds)
        )

    def rank(
        self, batches: Iterator[pa.RecordBatch], known: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``(item, doc_id, score)`` for the top-k candidates, given the best scores ``known`` so far."""
        search = DualTreeSearch(self._tree, known, len(self._numbers))
        for batch in batches:
            for docs in (
                batch[part].sort_by("doc_id")
                for part in iter_slices_by_bytes(batch["counts"], _TREE_BYTES)
            ):
                packed, bounds = from_binaries(docs["counts"], "i8")
                counts = SparseVectors(
                    self._numbers[packed >> 32], packed & 0xFFFFFFFF, bounds
                )
                impacts = self._bm25.impacts(
                    counts, docs["length"].to_pylist(), *self._totals
                )
                items, doc_indices, scores = search.search(VectorTree(impacts))
                yield pa.record_batch(
                    {
                        "item": items,
                        "doc_id": docs["doc_id"].take(doc_indices),
                        "score": scores,
                    }
                )
            release_memory()


def _search_document_batch(
    doc_vectors: DataFrame, ranker: _BlockRanker, known: np.ndarray
) -> DataFrame:
    broadcast = broadcast_model(doc_vectors.sparkSession, (ranker, known))
    schema = f"item bigint, doc_id {doc_vectors.schema['doc_id'].dataType.simpleString()}, score bigint"
    return doc_vectors.mapInArrow(
        lambda batches: broadcast.value[0].rank(batches, broadcast.value[1]), schema
    )


def _rank_block(docs: DataFrame, block: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    spark = docs.sparkSession
    items = block.select("item_id", "text").toArrow()
    tokens = TokenizedTexts.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    terms = np.unique(tokens.hashes()).view(np.int64)
    vocabulary = LookupTable(pa.table({"term": terms}))
    doc_vectors = _count_document_terms(docs, broadcast_model(spark, vocabulary))
    ranker = _BlockRanker(
        _count_terms(tokens, vocabulary),
        bm25,
        *_compute_corpus_stats(doc_vectors, len(terms)),
    )

    top_scores = np.zeros((len(items), k), np.int64)
    order = [desc("score"), asc_nulls_last("doc_id")]
    first_wave = checkpoint(
        top_k_per_group(
            _search_document_batch(doc_vectors.filter("wave = 0"), ranker, top_scores),
            k,
            ["item"],
            order,
        )
    )
    item, rank, score = (
        column.to_numpy()
        for column in first_wave.select("item", "rank", "score").toArrow()
    )
    top_scores[item, rank - 1] = score
    candidates = first_wave.drop("rank").unionByName(
        _search_document_batch(doc_vectors.filter("wave = 1"), ranker, top_scores)
    )

    item_ids = spark.createDataFrame(
        pa.table({"item": np.arange(len(items)), "item_id": items["item_id"]})
    )
    ranked = top_k_per_group(candidates, k, ["item"], order).join(
        F.broadcast(item_ids), "item"
    )
    ranked = checkpoint(ranked.select("item_id", "rank", "doc_id", "score"))
    discard(first_wave)
    discard(doc_vectors)
    return ranked


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` of ``docs (doc_id, text)`` for each of ``items (item_id, text)`` by BM25 score.

    The result is ``(item_id, rank, doc_id, score)`` and includes only positive scores. Ranks start at 1, and ties
    are broken by ascending ``doc_id``, nulls last. Texts are tokenized in full into runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lower-cased, and terms are identified by a 64-bit hash. If the items exceed
    ``max_block_bytes`` in total, they are split into blocks and the corpus is scanned once per block.

    A text that is null or has no terms matches nothing and is excluded from the corpus statistics. Duplicate
    documents are counted and ranked separately. Duplicate items count once, and different texts with the same
    ``item_id``, which may be null, are ranked separately. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    item_sizes = (
        items.select("item_id", text_or_empty())
        .distinct()
        .withColumn("size", octet_length("text") + 8 * k)
    )
    block = F.floor((col("running_total") - col("size")) / max_block_bytes)
    item_blocks = running_total(item_sizes, "size", "item_id").withColumn(
        "block", block
    )
    block_ids = sorted(
        row.block for row in item_blocks.select("block").distinct().collect()
    ) or [0]
    return union_all(
        [
            _rank_block(docs, item_blocks.filter(col("block") == block_id), k, bm25)
            for block_id in block_ids
        ]
    )
