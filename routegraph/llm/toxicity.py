"""A toxicity classifier: logistic regression on hashed words, stems, bigrams and skip-grams.

Training is sharded by feature (see ``ftrl``). L1 regularization keeps the weights sparse, so the model
can be broadcast and a corpus scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length, struct, xxhash64

from routegraph.llm.ftrl import (
    BIAS_FEATURE,
    EXAMPLE_BITS,
    FEATURE_BITS,
    POSTING_SCHEMA,
    FtrlConfig,
    partition_postings,
    fit,
    sigmoid,
)
from routegraph.llm.lookups import LookupTable
from routegraph.llm.ragged import parent_indices
from routegraph.llm.tasks import (
    add_columns,
    flat_map_batches,
    broadcast_model,
    text_or_empty,
)
from routegraph.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, chain
from routegraph.plans.scratch import discard, spill

MAX_EXAMPLES = 30_000
# Bytes of training text per feature shard.
SHARD_BYTES = 2 << 20
# Maximum number of words between the two words of a skip-gram.
MAX_SKIP = 2
# Prefixes of longer words are also terms, so rare forms of the same stem share features.
STEM_BYTES = range(4, 9)
# A term emits one feature per count threshold it reaches in a text, to distinguish repeated use from a single mention.
COUNT_LEVELS = (1, 2, 4)
THRESHOLD = 0.5

_LEVEL_BITS = 2


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each term type, yield the text index and 64-bit hash of every occurrence."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS, lower=False)
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds).astype(np.int32)
    yield np.arange(len(texts), dtype=np.int32), np.full(
        len(texts), BIAS_FEATURE, np.uint64
    )
    yield text_indices, hashes
    for n_bytes in STEM_BYTES:
        word_indices, stem_hashes = words.stems(n_bytes)
        yield text_indices[word_indices], stem_hashes
    for distance in range(1, MAX_SKIP + 2):
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = chain(hashes[:-distance] + np.uint64(distance), hashes[distance:])
        yield text_indices[distance:][same_text], pair_hashes[same_text]


def _extract_features(
    texts: pa.Array, known: LookupTable | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of feature ids and text indices, restricted to ``known`` terms if given."""
    occurrences = []
    for text_indices, hashes in _hash_terms(texts):
        terms = (hashes >> 64 - FEATURE_BITS + _LEVEL_BITS).view(np.int64)
        selected = (
            slice(None) if known is None else np.flatnonzero(known.rows_of(terms) >= 0)
        )
        occurrences.append(terms[selected] << EXAMPLE_BITS | text_indices[selected])
    pairs, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    levels, pair_indices = np.nonzero(np.less_equal.outer(COUNT_LEVELS, counts))
    return (
        pairs[pair_indices] >> EXAMPLE_BITS << _LEVEL_BITS | levels,
        pairs[pair_indices] & (1 << EXAMPLE_BITS) - 1,
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Materialize a sample of ``(lot, toxic, text)`` rows, where ``lot`` is a hash identifying the example."""
    doc_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_ids)
    labelled = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return spill(
        labelled.select(xxhash64("doc_id", "text").alias("lot"), "toxic", "text")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> pa.Table:
    """Train a ``(feature, weight)`` model on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Up to ``max_examples`` labelled texts are sampled by hash. Texts are never truncated; longer ones only
    increase the shard count. Label rows containing nulls are dropped, labels are averaged per ``doc_id``,
    and duplicate rows count as one example. Other columns are ignored. A model trained on no examples
    classifies nothing as toxic.
    """
    if max_examples > 1 << EXAMPLE_BITS:
        raise ValueError(f"max_examples must be at most {1 << EXAMPLE_BITS}")
    texts = _sample_labelled_texts(docs, labels, max_examples)
    examples = (
        texts.select("lot", "toxic", octet_length("text"))
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
    )
    example_keys, targets, text_sizes = (
        column.to_numpy() for column in examples.toArrow()
    )
    n_shards = int(text_sizes.sum()) // SHARD_BYTES + 1

    def build_postings(batch: pa.RecordBatch) -> list:
        batch = batch.filter(np.isin(batch["lot"], example_keys))
        features, text_indices = _extract_features(batch["text"])
        return partition_postings(
            features,
            np.searchsorted(example_keys, batch["lot"])[text_indices],
            n_shards,
        )

    # Adjacent examples share most of their index bits, so sorted ranges compress well in the shuffle.
    partitioned = (
        texts.repartitionByRange(n_shards, "lot")
        .dropDuplicates(["lot", "text"])
        .sortWithinPartitions("lot")
    )
    model = fit(
        flat_map_batches(partitioned.drop("toxic"), POSTING_SCHEMA, build_postings),
        n_shards,
        targets,
        ftrl,
    )
    discard(texts)
    return model


def _scores(texts: pa.Array, terms: LookupTable, weights: LookupTable) -> np.ndarray:
    features, text_indices = _extract_features(texts, terms)
    return sigmoid(
        np.bincount(
            text_indices, weights["weight"][weights.rows_of(features)], len(texts)
        )
    )


def score_toxicity(docs: DataFrame, model: pa.Table) -> DataFrame:
    """Add or replace the ``toxicity`` column, the probability that ``text`` is toxic.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty text
    is scored using only the bias term. Empty input produces empty output.
    """
    terms = pa.table({"term": np.unique(model["feature"].to_numpy() >> _LEVEL_BITS)})
    lookups_bc = broadcast_model(
        docs.sparkSession, (LookupTable(terms), LookupTable(model))
    )
    return add_columns(
        docs,
        "toxicity double",
        lambda texts: [_scores(texts, *lookups_bc.value)],
        text_or_empty(),
    )


def drop_toxic(
    docs: DataFrame, model: pa.Table, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` with toxicity strictly below ``threshold``, leaving their columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")
