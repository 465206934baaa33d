"""An interpolated modified Kneser-Ney n-gram model, trained and applied by shuffling packed arrays.

S. F. Chen and J. Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.

The model is a sharded table of counts. Each chunk of texts sends one request per shard for its distinct n-grams,
so frequent n-grams do not become hot keys, and computes probabilities from the responses. Because the responses
are counts, a training text can also be scored as if it had been held out.

Large inputs are counted and scored in several passes, each of which frees its shuffle files before the next starts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from routegraph.functions.packing import (
    messages_to_table,
    to_sorted_parts,
    pack,
    unpack,
)
from routegraph.llm.gram_counts import (
    NgramCountIndex,
    TextNgrams,
    count_histogram,
    count_shard,
    groups,
    merge_shard,
    build_occurrence_messages,
    pack_keys,
    select_encoded_rows,
    iter_shard_slices,
    unpack_keys,
)
from routegraph.llm.tasks import (
    freeze_imports,
    flat_map_batches,
    release_memory,
    broadcast_model,
    text_or_empty,
)
from routegraph.plans.joins import union_all
from routegraph.plans.layout import partition_count
from routegraph.plans.scratch import checkpoint, discard, spill
from routegraph.plans.sessions import rebind_to_session
from routegraph.plans.shards import MESSAGE_SCHEMA, Shards, Step

ORDER = 3
# Models with at most this many n-grams are broadcast, which avoids shuffling the texts.
MAX_BROADCAST_GRAMS = 500_000

# These settings only bound memory and disk usage and do not affect the scores. All sizes are in bytes of text.
CHUNK_BYTES = 1 << 20
MIN_TURN_BYTES = 32 << 20
MAX_COUNTING_TURNS, MAX_SCORING_TURNS = 5, 10
_BYTES_PER_PLAIN_ROW = 2
_CHUNKS_PER_BUNDLE = 3

_FALLBACK_DISCOUNT = 0.5
_SCORE_FIELDS = {
    "key": "bigint",
    "n_tokens": "bigint",
    "log_probability": "double",
    "trained_on": "boolean",
}
_SCORE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_FIELDS.items())

_Scorer = Callable[[TextNgrams, Sequence], list]


@dataclass(frozen=True)
class NgramModel:
    """Counts for ``n_grams`` keys, stored as one table per pass, plus the parameters ``TextNgrams.scores`` needs."""

    order: int
    shards: Shards
    tables: list[Step]
    n_grams: int
    discounts: np.ndarray
    vocabulary: tuple[int, int, float]

    def counts(self) -> DataFrame:
        """Return one ``(key, parts)`` row per shard."""
        return self.shards.gathered(*(table.kept for table in self.tables))

    def discard(self) -> None:
        """Free the model's files. The model cannot be used afterwards."""
        for table in self.tables:
            discard(table.saved)


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1


def _estimate_discounts(count_of_counts: Counter) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    scale = (
        count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        if count_of_counts[1] and count_of_counts[2]
        else _FALLBACK_DISCOUNT
    )
    discounts = [0.0, scale]
    for n in (2, 3):
        estimate = n - (n + 1) * scale * count_of_counts[n + 1] / max(
            count_of_counts[n], 1
        )
        # A small corpus may give an out-of-range estimate; fall back to the previous count's discount.
        discounts.append(estimate if 0 < estimate < n else discounts[-1])
    return discounts


def _count_ngrams_for_pass(
    texts: DataFrame, order: int, shards: Shards, pass_index: int, n_passes: int
) -> Step:
    """Build the count table for the n-grams assigned to this pass by their last two words."""
    n_shards = shards.n_shards

    def build_messages(batch: pa.RecordBatch) -> list[list]:
        messages = build_occurrence_messages(
            batch, order, n_shards, pass_index, n_passes
        )
        return [[message[i] for message in messages] for i in range(3)]

    messages = flat_map_batches(texts, MESSAGE_SCHEMA, build_messages, 2 * CHUNK_BYTES)
    count_step = shards.step(
        partial(count_shard, order, n_shards), shards.delivered(messages)
    )
    table = shards.step(merge_shard, count_step.kept, count_step.sent)
    discard(count_step.saved)
    return table


def train_ngram_model(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Train a model on all of ``texts.text``, reading it once per pass. The model stays distributed at any size.

    Words are split on ASCII whitespace, preserving case and punctuation. Null texts are treated as empty,
    and duplicates are counted each time. A model trained on no texts gives every token a probability of 1.
    """
    texts = texts.select(text_or_empty(), xxhash64(text_or_empty()).alias("text_key"))
    n_bytes = _count_text_bytes(texts)
    n_passes = min(ceil(n_bytes / MIN_TURN_BYTES), MAX_COUNTING_TURNS)
    n_rows = n_bytes * MAX_COUNTING_TURNS // (n_passes * _BYTES_PER_PLAIN_ROW)
    shards = Shards(texts.sparkSession, partition_count(texts.sparkSession, n_rows))
    tables = [
        _count_ngrams_for_pass(
            rebind_to_session(texts, shards.session), order, shards, i, n_passes
        )
        for i in range(n_passes)
    ]

    schema = "length bigint, count bigint, n_grams bigint, total bigint"
    shard_histograms = shards.rows(
        count_histogram, schema, *(table.kept for table in tables)
    )
    count_of_counts = [Counter() for _ in range(order + 1)]
    totals = Counter()
    for length, count, n_grams, total in (
        shard_histograms.groupBy("length", "count").sum("n_grams", "total").collect()
    ):
        count_of_counts[length][count] = n_grams
        totals[length] += total
    discounts = np.array(
        [_estimate_discounts(histogram) for histogram in count_of_counts[1:]]
    )
    discount_mass = sum(
        discounts[0, min(count, 3)] * n_words
        for count, n_words in sorted(count_of_counts[1].items())
    )
    n_grams = sum(histogram.total() for histogram in count_of_counts)
    return NgramModel(
        order,
        shards,
        tables,
        n_grams,
        discounts,
        (count_of_counts[1].total(), totals[1], discount_mass),
    )


def _score_with_broadcast(
    texts: DataFrame, model: NgramModel, score: _Scorer
) -> DataFrame:
    order = model.order
    packed = model.counts().selectExpr("explode(parts.data)").collect()
    broadcast_index = broadcast_model(
        texts.sparkSession, NgramCountIndex(data for (data,) in packed)
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        ngrams = TextNgrams(batch, order)
        return [
            batch["key"],
            *score(ngrams, broadcast_index.value.of(ngrams.distinct_keys())),
        ]

    return flat_map_batches(texts, _SCORE_SCHEMA, score_batch).dropDuplicates(["key"])


def _score_with_shards(
    texts: DataFrame, model: NgramModel, score: _Scorer
) -> DataFrame:
    """Score ``texts``, grouped by their ``chunk`` column, without shuffling the model. Returns a checkpoint."""
    order = model.order
    shards = model.shards
    n_shards = model.shards.n_shards

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys = TextNgrams(chunk.combine_chunks().to_batches()[0], order).distinct_keys()
        chunk_id = chunk["chunk"][0]
        return messages_to_table(
            [
                (shard, chunk_id.as_py(), pack_keys(keys[span]))
                for shard, span in iter_shard_slices(keys, n_shards)
            ]
        )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in batches:
            for parts, bundle in zip(batch["parts"], batch["questions"]):
                chunk_ids, requested_keys = zip(
                    *(
                        (chunk_id, unpack_keys(data)[0])
                        for chunk_id, data in to_sorted_parts(bundle)
                    )
                )
                keys = np.concatenate(requested_keys)
                unique_indices, inverse = groups(keys)
                counts = NgramCountIndex(data for _, data in to_sorted_parts(parts)).of(
                    keys.take(unique_indices)
                )
                payloads = select_encoded_rows(
                    *counts, *np.split(inverse, np.cumsum([*map(len, requested_keys)]))
                )
                ((shard, _),) = iter_shard_slices(keys[:1], n_shards)
                messages = [
                    (chunk_id, shard, pack(*payload))
                    for chunk_id, payload in zip(chunk_ids, payloads)
                ]
                yield from messages_to_table(messages).to_batches()
            release_memory()

    def score_chunk(texts_and_responses: pa.Table) -> pa.Table:
        batch = (
            texts_and_responses.select(["key", "text", "text_key"])
            .drop_null()
            .combine_chunks()
            .to_batches()[0]
        )
        responses = (
            texts_and_responses.select(["tag", "data"]).drop_null().sort_by("tag")
        )
        counts = list(
            map(np.concatenate, zip(*map(unpack, responses["data"].to_pylist())))
        )
        return pa.table(
            [batch["key"], *score(TextNgrams(batch, order), counts)],
            list(_SCORE_FIELDS),
        )

    partition_key = shards.key(f"chunk % {n_shards}").alias("place")
    group_cols = ["place", "chunk"]
    chunks = checkpoint(
        texts.select("*", partition_key).repartition("place").distinct()
    )
    requests = shards.delivered(
        chunks.groupBy(*group_cols).applyInArrow(build_requests, MESSAGE_SCHEMA)
    )
    # Bundle the requests so that a shard serves only a few chunks' worth at a time, however many chunks there are.
    bundles = requests.groupBy("key", expr(f"tag div {_CHUNKS_PER_BUNDLE * n_shards}"))
    bundles = bundles.agg(collect_list(struct("tag", "data")).alias("questions"))
    responses = (
        bundles.join(model.counts(), "key")
        .select("parts", "questions")
        .mapInArrow(serve_requests, MESSAGE_SCHEMA)
    )
    responses = (
        responses.withColumnRenamed("shard", "chunk")
        .select("*", partition_key)
        .repartition("place")
    )
    scored = checkpoint(
        union_all([chunks, responses])
        .groupBy(*group_cols)
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )
    discard(chunks)
    return scored


def _scores(
    texts: DataFrame, model: NgramModel, max_broadcast: int, held_out: bool
) -> DataFrame:
    """Score each distinct ``(key, text, text_key)`` and return the result as a spilled DataFrame."""
    spark = texts.sparkSession
    discounts = model.discounts
    vocabulary = model.vocabulary

    def score(ngrams: TextNgrams, counts: Sequence) -> list:
        return ngrams.scores(counts, discounts, vocabulary, held_out)

    texts = rebind_to_session(texts, model.shards.session)
    if model.n_grams <= max_broadcast:
        return spill(_score_with_broadcast(texts, model, score), reader=spark)
    n_bytes = _count_text_bytes(texts)
    n_passes = min(ceil(n_bytes / (2 * MIN_TURN_BYTES)), MAX_SCORING_TURNS)
    chunk_id = pmod(
        shiftright("key", 16), lit(ceil(n_bytes / (n_passes * CHUNK_BYTES)))
    )
    pass_inputs = (
        texts.filter(f"pmod(key, {n_passes}) = {i}").withColumn("chunk", chunk_id)
        for i in range(n_passes)
    )
    pass_scores = [
        _score_with_shards(pass_texts, model, score) for pass_texts in pass_inputs
    ]
    scores = spill(union_all(pass_scores), reader=spark)
    for df in pass_scores:
        discard(df)
    return scores


def compute_perplexities(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast: int = MAX_BROADCAST_GRAMS,
    *,
    held_out: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``log_probability`` (base 10) and ``perplexity``.

    Tokens are the words plus an end token, so a null or empty text has one token. Each row is scored on its
    own text, even if its ``doc_id`` is null or duplicated.

    With ``held_out``, a ``trained_on`` column flags the training texts, and each is scored leave-one-out, using
    the counts of all the others. Only the discounts still come from the full model.
    """
    key = xxhash64("doc_id", text_or_empty()).alias("key")
    texts = docs.select(
        key, text_or_empty(), xxhash64(text_or_empty()).alias("text_key")
    )
    scores = _scores(texts, model, max_broadcast, held_out)
    joined = docs.select(key, struct("*").dropFields("text").alias("row")).join(
        scores, "key"
    )
    score_cols = {
        name: col(name)
        for name in ("n_tokens", "log_probability", *["trained_on"] * held_out)
    }
    score_cols["perplexity"] = F.pow(10.0, -col("log_probability") / col("n_tokens"))
    row = col("row")
    for name, value in score_cols.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")
