"""Near-duplicate detection with SimHash: texts that share most shingles get fingerprints that differ in few bits.

M. S. Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002. Texts are read once and
never shuffled. Only distinct fingerprints are searched (``multi_index``), so exact duplicates add no search cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from routegraph.llm.multi_index import PAGE_FINGERPRINTS, find_spanning_links
from routegraph.llm.ragged import bounds_of, concat_ranges, segment_sums
from routegraph.llm.tasks import add_columns, text_or_empty
from routegraph.llm.words import TokenizedTexts
from routegraph.operators.components import weak_component_leaders
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import discard, spill

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# This seed makes shingle hashes match Spark's xxhash64.
HASH_SEED = 42


def _compute_simhashes(texts: pa.Array, width: int) -> np.ndarray:
    tokens = TokenizedTexts.of(texts)
    n_words = np.diff(tokens.bounds)
    total_words = tokens.bounds[-1]
    joined = (
        tokens.joined(np.arange(total_words), np.array([0, total_words]))[0]
        .as_buffer()
        .to_pybytes()
    )
    offsets = bounds_of(tokens.edges[1::2] - tokens.edges[::2] + 1)

    sizes = np.maximum(n_words - width + 1, n_words > 0)
    first_words = concat_ranges(tokens.bounds[:-1], sizes)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(np.minimum(n_words, width), sizes)] - 1
    digests = (
        xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, np.uint64, len(first_words)).view(np.int64)
    bounds = bounds_of(sizes)

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (2 * segment_sums(hashes >> bit & 1, bounds) > sizes).astype(
            np.int64
        ) << bit
    return fingerprints


def add_simhash(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the full ``text``, replacing any existing column of that name.

    Text is split on ASCII whitespace, with A-Z lower-cased. A shingle is ``width`` consecutive words joined by
    spaces, and every occurrence counts; a shorter text is one shingle. A bit is 1 if it is set in more than half
    of the shingles' XXH64 hashes, so a tie gives 0, and a null or blank text has fingerprint 0.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    return add_columns(
        docs,
        "fingerprint bigint",
        lambda texts: [_compute_simhashes(texts, width)],
        text_or_empty(),
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    page_size: int = PAGE_FINGERPRINTS,
) -> DataFrame:
    """Assign each row of ``fingerprints (doc_id, fingerprint)`` to a connected component.

    Returns ``(doc_id, fingerprint, component_id, component_size)``. Rows are linked if the Hamming distance between
    their fingerprints is at most ``max_distance``, and ``component_id`` is the smallest ``doc_id`` in the
    component. The search is exact, so no link is missed.

    Fingerprint 0 is not special, and null is treated as 0. Duplicate rows count as separate documents. Rows with
    null ids are linked too, and a component with only such rows has a null id. Other columns are ignored, and
    empty input gives an empty result.
    """
    docs = spill(
        fingerprints.select("doc_id", zeroifnull("fingerprint").alias("fingerprint"))
    )
    distinct = spill(
        docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n_rows")
        )
    )
    edges = find_spanning_links(distinct, max_distance, n_segments, page_size)
    labeled = distinct.join(
        weak_component_leaders(edges).toDF("fingerprint", "leader"),
        "fingerprint",
        "left",
    )
    labeled = labeled.withColumn("leader", coalesce("leader", "fingerprint"))
    aggs = F.min("first").alias("component_id"), F.sum("n_rows").alias("component_size")
    components = spill(
        skew_join(labeled, labeled.groupBy("leader").agg(*aggs), "leader").drop(
            "leader", "first", "n_rows"
        )
    )
    discard(edges)
    discard(distinct)
    return skew_join(docs, components, "fingerprint").select(
        "doc_id", *components.columns
    )


def drop_simhash_duplicates(
    docs: DataFrame, max_distance: int = MAX_DISTANCE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs (doc_id, text)``, keeping one unchanged row per ``find_fingerprint_components`` component.

    The row with the smallest id is kept; ties between equal or null ids are broken by input order.
    """
    fingerprinted = add_simhash(
        docs.select("doc_id", "text", struct("*").alias("row")), width
    )
    row_key = struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        monotonically_increasing_id().alias("n"),
    )
    # Materialize the rows so that their generated ids stay stable.
    keyed_docs = spill(
        fingerprinted.select(row_key.alias("doc_id"), "fingerprint", "row")
    )
    duplicates = (
        find_fingerprint_components(keyed_docs, max_distance)
        .filter("doc_id != component_id")
        .select("doc_id.n")
    )
    return (
        keyed_docs.select("doc_id.n", "row")
        .join(duplicates, "n", "left_anti")
        .select("row.*")
    )
