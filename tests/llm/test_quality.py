"""Tests for the Kneser-Ney model against a reference recursion, and for perplexity-based quality thresholds."""

import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from routegraph.llm import kneser_ney
from routegraph.llm.kneser_ney import compute_perplexities, train_ngram_model
from routegraph.llm.quality import QualityConfig, assess_quality, drop_low_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_text,
    split_on_whitespace,
)
from tests.support import create_df, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string"
START, END = 0, 1


def _ngrams(text, order):
    tokens = [*[START] * (order - 1), *split_on_whitespace(text), END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order, discounts=None):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in _ngrams(text, order))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.discounts = discounts or self.discounts
        self.totals = {
            context: sum(word_counts.values())
            for context, word_counts in self.followers.items()
        }
        self.left = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in word_counts.values()
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return backoff_prob
        count = self.followers[context].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.left[context] * backoff_prob
        ) / self.totals[context]


def _random_skewed_text(rng, n_words):
    return " ".join(f"w{int(3000 ** rng.random() ** 2)}" for _ in range(n_words))


@pytest.mark.parametrize("order", [1, 3])
def test_sharded_and_broadcast_scores_match_reference(spark, order):
    rng = random.Random(0)
    train_texts = [
        *(_random_skewed_text(rng, rng.randrange(150)) for _ in range(150)),
        None,
        "one",
        "one",
    ]
    reference = ReferenceNgramModel(train_texts, order)
    context = ("w1",) * (order - 1)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], "?"]
    ) == pytest.approx(1)

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, train_texts[0]),
        (None, _random_skewed_text(rng, 150_000)),
    ]
    log_probs = [
        [log10(reference.probability(ngram)) for ngram in _ngrams(text, order)]
        for _, text in rows
    ]
    expected = to_sorted_tuples(
        (
            doc_id,
            len(doc_log_probs),
            pytest.approx(10 ** -np.mean(doc_log_probs), rel=1e-5),
            "theirs",
        )
        for (doc_id, _), doc_log_probs in zip(rows, log_probs)
    )
    model = train_ngram_model(
        create_docs_df(spark, list(enumerate(train_texts))), order
    )
    for max_broadcast in (0, 300, 10**6):
        scored_df = compute_perplexities(
            create_docs_df(spark, rows), model, max_broadcast
        )
        assert (
            to_sorted_tuples(
                scored_df.select("doc_id", "n_tokens", "perplexity", "key")
            )
            == expected
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_multi_pass_held_out_scores_match_leave_one_out_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "MIN_TURN_BYTES", 12_000)
    monkeypatch.setattr(kneser_ney, "CHUNK_BYTES", 3000)
    rng = random.Random(2)
    train_texts = [
        *(_random_skewed_text(rng, rng.randrange(1, 250)) for _ in range(60)),
        "",
        "own own own own own",
    ]
    texts = [*train_texts[-8:], _random_skewed_text(rng, 7000)]
    full_reference = ReferenceNgramModel(train_texts, order)
    expected = []
    for doc_id, text in enumerate(texts):
        reference = ReferenceNgramModel(
            [other for other in train_texts if other != text],
            order,
            full_reference.discounts,
        )
        log_probability = sum(
            log10(reference.probability(ngram)) for ngram in _ngrams(text, order)
        )
        expected.append(
            (doc_id, text in train_texts, pytest.approx(log_probability, rel=1e-9))
        )
    model = train_ngram_model(
        create_docs_df(spark, list(enumerate(train_texts))), order
    )
    scored_df = compute_perplexities(
        create_docs_df(spark, list(enumerate(texts))), model, 0, held_out=True
    )
    assert len(model.tables) > 1
    assert (
        to_sorted_tuples(scored_df.select("doc_id", "trained_on", "log_probability"))
        == expected
    )


def _training_ids(spark, n_trusted):
    return {
        row.id for row in spark.range(n_trusted).filter("xxhash64(id) < 0").collect()
    }


def test_each_language_has_its_own_threshold(spark):
    rng = random.Random(1)
    vocab_sizes = {"plain": 20, "rich": 600}
    rows = [
        (n, random_text(rng, 150, vocab_sizes[lang], lang), lang)
        for n, lang in enumerate(["plain", "rich"] * 80)
    ]
    trusted_df = create_df(
        spark, [(doc_id,) for doc_id, _, _ in rows] * 2 + [(None,)], "doc_id bigint"
    )
    rich_text, junk_text = random_text(rng, 150, 600, "rich"), random_text(
        rng, 150, 9000, "#"
    )
    cases = {
        (200, rich_text, "rich"): True,
        (200, rich_text, "plain"): False,
        (201, junk_text, "rich"): False,
        (202, rich_text, None): True,
        (None, junk_text, "rare"): False,
        (203, None, "rich"): False,
        (204, " ", None): False,
    }
    config = QualityConfig(quantile=0.9)
    results = assess_quality(
        create_docs_df(spark, [*rows, *cases, *cases], SCHEMA), trusted_df, config
    ).collect()
    actual = [
        (row.doc_id, row.lang, row.keep)
        for row in results
        if row.doc_id not in range(160)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(n, lang, keep) for (n, _, lang), keep in cases.items()] * 2
    )

    trusted_rows = [row for row in results if row.doc_id in range(160)]
    assert (
        all(row.keep for row in trusted_rows)
        and sum(row.trained_on for row in trusted_rows) == 160
    )
    for lang in vocab_sizes:
        lang_rows = [row for row in trusted_rows if row.lang == lang]
        quantile = np.quantile([row.perplexity for row in lang_rows], 0.9)
        assert lang_rows[0].threshold == pytest.approx(
            config.tolerance * quantile, rel=0.005
        )


def test_all_trusted_documents_are_used_for_training_and_threshold(spark):
    rows = [(n, f"own{n} own{n} common{n % 7}", "en") for n in range(5000)]
    results = assess_quality(
        create_docs_df(spark, rows, SCHEMA), spark.range(5000).toDF("doc_id")
    ).collect()
    assert {row.doc_id for row in results if row.trained_on} == set(range(5000))
    held_out_scores = [row.perplexity for row in results]
    docs = create_docs_df(spark, rows, SCHEMA)
    assert max(
        row.perplexity
        for row in compute_perplexities(docs, train_ngram_model(docs)).collect()
    ) < min(held_out_scores)
    assert results[0].threshold == pytest.approx(
        1.5 * np.quantile(held_out_scores, 0.99), rel=0.005
    )


def test_drops_only_empty_texts_without_trusted_documents(spark):
    docs = create_docs_df(
        spark,
        [(1, "a b", "en"), (1, "a b", "en"), (1, "", "en"), (None, "#", None)],
        SCHEMA,
    )
    filtered_df = drop_low_quality(docs, create_df(spark, [], "doc_id bigint"))
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(docs.filter("text != ''"))


def test_filter_vocabulary_covers_all_training_documents(spark):
    train_ids = _training_ids(spark, 5000)

    def make_text(n):
        return " ".join(f"w{n}.{i}" for i in range(20))

    # Half the texts have unique words; the rest duplicate one of those texts with a trailing space.
    first_id = spark.range(5000).orderBy(xxhash64("id")).first().id
    rows = [
        (n, make_text(n) if n in train_ids else f"{make_text(first_id)} ", "en")
        for n in range(5000)
    ]
    docs = create_docs_df(spark, [*rows, (5000, make_text(5000), "en")], SCHEMA)
    filtered_df = drop_low_quality(docs, spark.range(5000).toDF("doc_id"))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(5001)
    ), "trusted texts have new words too"

    # A threshold set by the duplicated text is too strict for out-of-vocabulary words.
    duplicates_df = create_docs_df(
        spark, [(6000 + n, f" {text}", "en") for n, text, _ in rows], SCHEMA
    )
    filtered_df = drop_low_quality(
        docs.union(duplicates_df),
        spark.range(5000).toDF("doc_id"),
        QualityConfig(quantile=0.25),
    )
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id >= 5000").collect()
    ) == list(range(6000, 11000))
