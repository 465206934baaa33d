"""Tests for FTRL-proximal against the published algorithm, and for the toxicity classifier on held-out texts.

The insults in these texts are made-up placeholders.
"""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from math import copysign, exp, log, sqrt

import numpy as np
import pytest

from routegraph.llm import toxicity
from routegraph.llm.ftrl import FtrlConfig, sigmoid
from routegraph.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, random_text
from tests.support import create_df, to_sorted_tuples, rows_by_key, physical_plan

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlConfig(alpha=0.3, beta=0.7, l1=0.4, l2=0.2)
    rng = random.Random(0)
    z = np.zeros(6)
    n = np.zeros(6)
    ref_z = [0.0] * 6
    ref_n = [0.0] * 6
    for _ in range(200):
        active_features = rng.sample(range(6), 3)
        label = float(0 in active_features)
        is_active = np.isin(np.arange(6), active_features)
        z, n = ftrl.update(
            z, n, (sigmoid(ftrl.weights(z, n) @ is_active) - label) * is_active
        )

        denominators = {
            i: (ftrl.beta + sqrt(ref_n[i])) / ftrl.alpha + ftrl.l2
            for i in active_features
        }
        thresholded_z = {
            i: ref_z[i] - copysign(ftrl.l1, ref_z[i])
            for i in active_features
            if abs(ref_z[i]) > ftrl.l1
        }
        weights = {
            i: -thresholded_z.get(i, 0) / denominators[i] for i in active_features
        }
        gradient = 1 / (1 + exp(-sum(weights.values()))) - label
        for i in active_features:
            ref_z[i] += (
                gradient
                - (sqrt(ref_n[i] + gradient**2) - sqrt(ref_n[i]))
                / ftrl.alpha
                * weights[i]
            )
            ref_n[i] += gradient**2
    assert [*z, *n] == pytest.approx(ref_z + ref_n)


def _random_example(draw):
    """Generate a ``(text, label)`` pair. Toxic texts have an insult, or a bigram or skip-gram of otherwise benign words."""
    is_toxic = draw.random() < 0.3
    benign_phrases = ["you", "goose", "get", "lost", "goose you", "lost w1 get"]
    toxic_phrases = (
        [draw.choice(["BLOCKHEAD!", "you goose", f"get {random_text(draw, 1)} lost"])]
        if is_toxic
        else []
    )
    parts = [
        f"{random_text(draw, 8)} {phrase}"
        for phrase in [*toxic_phrases, *draw.sample(benign_phrases, 3)]
    ]
    return " ".join(draw.sample(parts, len(parts))), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [_random_example(rng) for _ in range(1500)]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    docs = create_docs_df(
        spark, [*rows, *rows[:9], (None, "no id"), (2000, None), (2001, "unlabelled")]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "SHARD_BYTES", 80_000)
        return train_toxicity(
            docs,
            create_df(
                spark, [*labels, (None, 1), (2000, 0), (2001, None)], LABEL_SCHEMA
            ),
        )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    rng = random.Random(2)
    examples = [_random_example(rng) for _ in range(400)]
    docs = create_docs_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    scores = rows_by_key(score_toxicity(docs, model).select("doc_id", "toxicity"))
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == label
                for doc_id, (_, label) in enumerate(examples)
            ]
        )
        > 0.98
    )
    assert len(model) < 200


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_toxic_text = f"{'filler ' * 200_000} blockhead"
    docs = create_docs_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, long_toxic_text),
            (3, "Blockhead " * 9),
        ],
    )
    scores = {row.text: row.toxicity for row in score_toxicity(docs, model).collect()}
    assert (
        0
        < scores[None]
        == scores[""]
        == scores["one"]
        < 0.5
        < scores[long_toxic_text]
        == scores["Blockhead " * 9]
    )
    assert to_sorted_tuples(drop_toxic(docs, model)) == [
        row for row in to_sorted_tuples(docs) if scores[row[1]] < 0.5
    ]
    assert drop_toxic(docs.limit(0), model).isEmpty()
    assert "Exchange" not in physical_plan(
        drop_toxic(create_df(spark, [("a",)], "text string"), model)
    )


def test_drops_nothing_without_toxic_training_examples(spark):
    docs = create_docs_df(spark, [(1, "blockhead")])
    assert (
        drop_toxic(
            docs, train_toxicity(docs, create_df(spark, [(2, 1)], LABEL_SCHEMA))
        ).count()
        == 1
    )
    assert (
        drop_toxic(
            docs, train_toxicity(docs, create_df(spark, [(1, 0)], LABEL_SCHEMA))
        ).count()
        == 1
    )


def _random_bilingual_example(draw, index):
    """Generate a ``(text, label)`` pair. Every 50th index uses a rare language with its own vocabulary and insult."""
    prefix = "r" if index % 50 == 0 else "w"
    is_toxic = draw.random() < 0.3
    insult = "dussel" if prefix == "r" else "blockhead"
    return (
        f"{random_text(draw, 10, stem=prefix)} {insult if is_toxic else ''} {random_text(draw, 10, stem=prefix)}",
        int(is_toxic),
    )


def test_learns_rare_language_regardless_of_shard_count(spark, monkeypatch):
    rng = random.Random(3)
    texts, labels = zip(*(_random_bilingual_example(rng, i) for i in range(2000)))
    docs = create_docs_df(spark, list(enumerate(texts)))
    labels_df = create_df(spark, list(enumerate(labels)), LABEL_SCHEMA)
    single_shard_model = train_toxicity(docs, labels_df)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", sum(map(len, texts)) // 16)
    model = train_toxicity(docs, labels_df)

    held_out = [_random_bilingual_example(rng, 0) for _ in range(200)]
    filtered_df = drop_toxic(
        create_docs_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(held_out)]
        ),
        model,
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, (_, label) in enumerate(held_out) if not label
    }
    assert model.equals(single_shard_model)


def _reference_features(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
    terms = Counter(
        [
            (),
            *words,
            *((word[:n],) for word in words for n in range(4, 9) if len(word) > n),
        ]
    )
    terms.update((*pair, gap) for gap in (1, 2, 3) for pair in zip(words, words[gap:]))
    return {
        (term, min_count)
        for term, count in terms.items()
        for min_count in (1, 2, 4)
        if count >= min_count
    }


def _train_reference_model(examples, ftrl):
    """Train a reference model on unhashed features with full-batch updates."""
    features = [_reference_features(text) for text, _ in examples]
    labels = [label for _, label in examples]
    inverted_index = defaultdict(list)
    base_rate = (sum(labels) + 1) / (len(labels) + 3)
    bias = ((), 1)
    for i, active_features in enumerate(features):
        for feature in active_features:
            inverted_index[feature].append(i)
    prior = log(base_rate / (1 - base_rate))
    values = {}
    for feature, indices in inverted_index.items():
        n_toxic = sum(labels[i] for i in indices)
        value = abs(
            log(
                (n_toxic + 10 * base_rate)
                / (len(indices) - n_toxic + 10 * (1 - base_rate))
            )
            - prior
        )
        if (
            feature == bias
            or len(indices) > 1
            and value * abs(n_toxic - len(indices) * base_rate) > 2
        ):
            values[feature] = 1 if feature == bias else value
    ftrl = replace(ftrl, l1=ftrl.l1 * sqrt(len(labels)))
    state = dict.fromkeys(values, (0, 0))
    weights = Counter()
    for _ in range(ftrl.epochs):
        errors = [
            sigmoid(prior + sum(weights[f] for f in active_features)) - y
            for active_features, y in zip(features, labels)
        ]
        for feature, value in values.items():
            state[feature] = ftrl.update(
                *state[feature], value * sum(errors[i] for i in inverted_index[feature])
            )
            weights[feature] = value * ftrl.weights(*state[feature])
    weights[bias] += prior
    return weights


def test_scores_match_reference_model_with_very_long_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 100_000)
    rng = random.Random(4)
    ftrl = FtrlConfig(epochs=5, batches=1)
    examples = [
        (f"{text} {'Rüpel ' * rng.randrange(5) * label}", label)
        for text, label in map(_random_example, [rng] * 300)
    ]
    examples += [
        (f"{random_text(rng, 80_000, 10**6)} {'blockhead' * label}", label)
        for label in (0, 1)
    ] + [(None, 0)]
    texts, labels = zip(*examples)
    docs = create_docs_df(spark, list(enumerate(texts)))
    labels_df = create_df(spark, list(enumerate(labels)), LABEL_SCHEMA)
    model = train_toxicity(docs, labels_df, ftrl=ftrl)
    weights = _train_reference_model(examples, ftrl)
    expected = [
        sigmoid(sum(weights[feature] for feature in _reference_features(text)))
        for text in texts
    ]
    scores = rows_by_key(score_toxicity(docs, model).select("doc_id", "toxicity"))
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-5)
    assert drop_toxic(docs.filter("doc_id = 0"), model, threshold=scores[0]).isEmpty()


def test_oversized_model_raises_instead_of_truncating(spark):
    texts, labels = zip(*map(_random_example, [random.Random(5)] * 200))
    docs = create_docs_df(spark, list(enumerate(texts)))
    labels_df = create_df(spark, list(enumerate(labels)), LABEL_SCHEMA)
    with pytest.raises(ValueError, match="raise l1"):
        train_toxicity(docs, labels_df, ftrl=FtrlConfig(epochs=1, max_weights=2))


def test_max_examples_is_enforced_with_duplicate_doc_ids(spark):
    docs = create_docs_df(spark, [(1, f"{i} {'long ' * 120_000}") for i in range(8)])
    model = train_toxicity(
        docs,
        create_df(spark, [(1, 1)], LABEL_SCHEMA),
        max_examples=2,
        ftrl=FtrlConfig(epochs=0),
    )
    assert model.to_pylist() == [{"feature": 0, "weight": pytest.approx(log(3 / 2))}]
