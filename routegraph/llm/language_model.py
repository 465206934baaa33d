"""Score whole documents with a GRU language model trained on an entire corpus.

A token's probability has four factors: its band, its class, its symbol, and the token given the symbol.
The network predicts the first three from all preceding tokens in the document. Symbols and classes are
derived from corpus counts (``lexicon``). The rarest words share symbols and split their probability in
proportion to their counts, which are kept in a distributed table that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    size,
    zeroifnull,
)

from routegraph.llm.gru import Gru, GruTrainer
from routegraph.llm.lexicon import (
    SMOOTHING,
    Lexicon,
    build_lexicon,
    count_words,
    build_class_hierarchy,
    pack_symbols,
    compute_context_vectors,
)
from routegraph.llm.ragged import bounds_of, from_binaries, segment_sums, to_lists
from routegraph.llm.tasks import (
    add_columns,
    release_memory,
    broadcast_model,
    iter_slices_by_bytes,
    sum_vectors,
    text_or_empty,
)
from routegraph.plans.scratch import discard, spill

# Broadcast this many of the most frequent words, which would otherwise be hot keys in the join.
MAX_BROADCAST_WORDS = 500_000

_NETWORK_BYTES = 32 << 20
_LOG_UNIT = 1e-10
# Train more than one network replica per core only if each gets this many tokens per weight.
_TOKENS_PER_WEIGHT = 5
# Cap on a replica's weight relative to the average replica, which keeps its update within float16 range.
_MAX_COPY_WEIGHT = 100


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network size and training hyperparameters.

    Attributes:
        coverage: the most frequent words get dedicated symbols until they cover this fraction of all
            occurrences, or only words that occur once remain.
        max_words: an error is raised if ``coverage`` needs more words than this, since the network is broadcast.
        n_topics: number of topics that symbols are clustered into by context; each is split into classes.
        schedule: ``(shares, learning rate)`` for each phase. Documents are split across phases in proportion
            to the shares, so each is trained on once. Within a phase every task trains its own replica of
            the network, and the replicas are averaged; short early phases keep them from diverging.
    """

    hidden: int = 16
    coverage: float = 0.8
    max_words: int = 1_000_000
    n_topics: int = 12
    schedule: tuple[tuple[int, float], ...] = (
        (1, 0.02),
        (2, 0.016),
        (4, 0.01),
        (9, 0.004),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_words (word, n)`` holds the counts of words that are not in the lexicon."""

    network: Gru
    lexicon: Lexicon
    rare_words: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def _train_phase(
    packed: DataFrame,
    n_tokens: int,
    symbol_mapping: np.ndarray,
    network: Gru,
    learning_rate: float,
) -> Gru:
    """Train replicas and return their token-weighted average. Only weight deltas are transferred, as float16."""
    n_weights = len(network.values)
    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    n_replicas = n_cores * max(
        n_tokens // (_TOKENS_PER_WEIGHT * n_weights * n_cores), 1
    )

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = GruTrainer(network, learning_rate)
        for packed_symbols in (batch["symbols"] for batch in batches if batch.num_rows):
            trainer.learn(
                symbol_mapping[from_binaries(packed_symbols, symbol_mapping.dtype)[0]]
            )
            release_memory()
        if trainer.n_symbols:
            weight = min(
                trainer.n_symbols * n_replicas / (n_tokens + 1), _MAX_COPY_WEIGHT
            )
            weighted_delta = (
                np.append(trainer.network.values - network.values, 1) * weight
            )
            yield pa.record_batch({"sum": [weighted_delta.astype("f2").tobytes()]})

    total = sum_vectors(
        packed.coalesce(n_replicas).mapInArrow(train_replica, "sum binary"),
        n_weights,
        "f2",
    )
    return (
        Gru(
            *network.sizes, network.values + (total[:-1] / total[-1]).astype(np.float32)
        )
        if total.any()
        else network
    )


def train_language_model(
    docs: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    max_broadcast: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count the tokens in ``docs.text`` and train the network on all of them.

    Tokens are the words, split on ASCII whitespace with A-Z lowercased, plus an end token. Words are
    identified by a 64-bit hash. Null texts are treated as empty, duplicate rows are counted each time,
    and empty input yields a model with a uniform distribution over symbols.

    The counts do not depend on how ``docs`` is partitioned. The network weights do, since per-task
    replicas are averaged; reuse the same model to compare scores across runs.
    """
    texts = docs.select(text_or_empty())
    counts = count_words(texts)
    n_documents = texts.count()
    n_words, n_distinct = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    lexicon, rare_words = build_lexicon(
        counts, n_documents, config.coverage, config.max_words, max_broadcast
    )
    packed = pack_symbols(texts, lexicon)
    contexts = compute_context_vectors(packed, lexicon)
    order, fan_outs = build_class_hierarchy(
        lexicon.symbol_counts, contexts, config.n_topics
    )
    symbol_mapping = np.argsort(order).astype(lexicon.word_symbols.dtype)
    lexicon = lexicon.renumbered(symbol_mapping)

    network = Gru.untrained(
        config.hidden, fan_outs, lexicon.symbol_counts, contexts[order]
    )
    n_shares = sum(shares for shares, _ in config.schedule)
    offset = 0
    for shares, learning_rate in config.schedule:
        phase_docs = packed.filter(
            pmod("lot", lit(n_shares)).between(offset, offset + shares - 1)
        )
        network = _train_phase(
            phase_docs,
            n_words * shares // n_shares,
            symbol_mapping,
            network,
            learning_rate,
        )
        offset += shares
    discard(packed)
    return LanguageModel(
        network,
        lexicon,
        rare_words,
        n_documents,
        n_words + n_documents,
        n_distinct + (n_documents > 0),
    )


def _score_texts(texts: pa.Array, lexicon: Lexicon, network: Gru) -> list:
    """Compute the score terms that do not need rare-word counts, and list each text's rare words."""
    symbols = []
    batches = []
    log_counts = np.log10(lexicon.symbol_counts)
    for span in iter_slices_by_bytes(texts):
        words, hashes, rows, tokens = lexicon.read(texts[span])
        n_tokens = np.diff(words.bounds) + 1
        missing = np.flatnonzero(rows < 0)
        symbols.append(tokens)
        log_count_sums = (
            segment_sums(
                np.log10(lexicon.words["n"].take(rows) + SMOOTHING), words.bounds
            ),
            segment_sums(log_counts.take(tokens), bounds_of(n_tokens)),
        )
        rare_words = to_lists(hashes[missing], np.searchsorted(missing, words.bounds))
        batches.append(
            pa.record_batch(
                [n_tokens, *log_count_sums, rare_words],
                ["n", "words", "symbols", "rare"],
            )
        )
    n_tokens, word_log_counts, symbol_log_counts, rare_words = pa.concat_batches(
        batches
    ).columns
    log_likelihoods = network.log_likelihoods(
        np.concatenate(symbols), bounds_of(n_tokens.to_numpy())
    )
    return [
        n_tokens,
        word_log_counts,
        log_likelihoods / log(10) - symbol_log_counts.to_numpy(),
        rare_words,
    ]


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row of ``docs (doc_id, text)``.

    ``score`` is the model's log10 probability of the whole text, including the end token. ``base_score`` is
    the same under a unigram model with the same counts. ``n_known`` is the number of tokens seen in training.

    A null or empty text consists of one end token. Each row is scored on its own text, even if its id is null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, (model.lexicon, model.network))
    schema = "n_tokens bigint, log_counts double, log_ratios double, rare array<bigint>"
    texts = docs.select("doc_id", text_or_empty())
    scored = add_columns(
        texts,
        schema,
        lambda text_batch: _score_texts(text_batch, *model_broadcast.value),
        "text",
        max_bytes=_NETWORK_BYTES,
    )
    # Materialize so that the row ids are stable and inference runs only once.
    scored = spill(scored.drop("text").withColumn("row", monotonically_increasing_id()))

    # Correct for rare words, which were scored as unseen above. Sum as integers to be independent of row order.
    correction = (
        F.sum(rint(F.log10(col("n") / SMOOTHING + 1) / _LOG_UNIT).cast("long"))
        * _LOG_UNIT
    )
    rare_matches = scored.select("row", explode("rare").alias("word")).join(
        model.rare_words, "word"
    )
    rare_matches = rare_matches.groupBy("row").agg(
        count("*").alias("n_found"), correction.alias("correction")
    )
    scored = scored.withColumn("n_rare", size("rare")).drop("rare")
    scored = scored.join(rare_matches, "row", "left").fillna(
        0, ["n_found", "correction"]
    )

    n_tokens = col("n_tokens")
    log_counts = (
        col("log_counts") + col("correction") + log10(model.n_documents + SMOOTHING)
    )
    log_total = log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        (n_tokens - col("n_rare") + col("n_found") - int(model.n_documents == 0)).alias(
            "n_known"
        ),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (log_counts + col("log_ratios")).alias("score"),
    )
