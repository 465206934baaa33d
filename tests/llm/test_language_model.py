"""Test the GRU language model against numerical gradients, reference implementations and held-out texts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from routegraph.llm import gru
from routegraph.llm.gru import END, Gru
from routegraph.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from routegraph.llm.ragged import bounds_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    lowered,
    random_text,
    split_on_whitespace,
)
from tests.support import to_sorted_tuples, rows_by_key


@pytest.fixture
def network():
    """GRU with random float64 weights, for 12 symbols grouped into 3 classes and 2 topics."""
    sizes = 5, [[2], [1, 2], [1, 4, 7]]
    return Gru(*sizes, np.random.default_rng(0).normal(0, 0.5, Gru(*sizes).values.size))


def _reference_log_likelihood(network, document):
    state, total = np.zeros(network.sizes[0]), 0.0
    levels = list(zip(network.outputs, map(bounds_of, network.sizes[1])))
    for previous_symbol, symbol in zip([END, *document], document):
        input_projection = (
            network.from_input @ network.embeddings[previous_symbol]
            + network.biases[..., 0]
        )
        state_projection = network.from_state @ state
        update, reset = 1 / (
            1 + np.exp(-2 * (input_projection[:2] + state_projection[:2]))
        )
        state = update * state + (1 - update) * np.tanh(
            input_projection[2] + reset * state_projection[2]
        )
        for weights, bounds in reversed(levels):
            group = np.count_nonzero(bounds[1:] <= symbol)
            exponent, fraction = np.divmod(
                weights[bounds[group] : bounds[group + 1]]
                @ np.append(state, 1)
                / np.log(2),
                1,
            )
            exp_logits = 2**exponent * (
                1 + fraction if weights.dtype == np.float32 else 2**fraction
            )
            total = total + np.log(
                exp_logits[symbol - bounds[group]] / exp_logits.sum()
            )
            symbol = group
    return total


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (
        rng.integers(0, 12, (6, 4)),
        rng.integers(0, 12, (6, 4)),
        rng.normal(0, 0.5, (4, 5)),
    )
    window[0][3, 1] = END
    numerical_gradient = []
    for step in 1e-6 * np.eye(network.values.size):
        loss_plus, loss_minus = (
            Gru(*network.sizes, network.values + delta).backpropagate(*window)[0]
            for delta in (step, -step)
        )
        numerical_gradient.append((loss_plus - loss_minus) / 2e-6)
    assert network.backpropagate(*window)[1].values == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_chunking_a_class_preserves_loss_and_gradient(network, monkeypatch):
    rng = np.random.default_rng(3)
    window = (
        rng.integers(0, 12, (9, 7)),
        rng.integers(1, 12, (9, 7)),
        rng.normal(0, 0.5, (7, 5)),
    )
    loss, gradient, _ = network.backpropagate(*window)
    monkeypatch.setattr(gru, "_CACHED_ODDS", 16)
    monkeypatch.setattr(gru, "_MIN_SPAN_ROWS", 3)
    chunked_loss, chunked_gradient, _ = network.backpropagate(*window)
    assert chunked_loss == pytest.approx(
        loss
    ) and chunked_gradient.values == pytest.approx(gradient.values)


def test_hidden_state_persists_within_documents_and_resets_between_them(network):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, 12, length), END]
        for length in (3, 0, 1500, 40, 40, 700, *range(60))
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents), bounds_of(list(map(len, documents)))
    )
    assert actual == pytest.approx(
        [_reference_log_likelihood(network, document) for document in documents]
    )


def test_symbol_probabilities_sum_to_one_in_float32(network):
    float32_network = Gru(*network.sizes, network.values.astype(np.float32))
    state = np.full((1, 5), 0.7, np.float32)
    inputs = np.array([[3]])
    losses = [
        float32_network.backpropagate(inputs, np.array([[symbol]]), state)[0]
        for symbol in range(12)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1, abs=1e-6)


def _unigram_scores(train_texts, text):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_on_whitespace(lowered(train_text)), None]
    )
    tokens = [*split_on_whitespace(lowered(text)), None]
    total = counts.total() + 0.1 * (len(counts) + 1)
    base_score = sum(log10((counts[token] + 0.1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, abs=1e-5),
    )


@pytest.mark.parametrize("n_training", [30, 0], ids=["trained", "untrained"])
def test_counts_and_scores_match_reference_for_edge_case_rows(spark, n_training):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        "ONE",
        "ONE",
        *(random_text(rng, 200, 3000) for _ in range(23)),
    ][:n_training]
    model = train_language_model(
        create_docs_df(spark, list(enumerate(train_texts))), max_broadcast=100
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "W1 w2 unseen"),
        (None, random_text(rng, 20_000, 4000)),
    ]
    actual = to_sorted_tuples(score_documents(create_docs_df(spark, rows), model))
    expected = to_sorted_tuples(
        (doc_id, *_unigram_scores(train_texts, text), text or "")
        for doc_id, text in rows
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]

    log_total = log10(model.n_tokens + 0.1 * (model.n_distinct + 1))
    for (_, n_tokens, _, base_score, score), (*_, text) in zip(actual, expected):
        symbols = model.lexicon.read(pa.array([text]))[-1]
        emission_log_prob = (
            base_score
            + n_tokens * log_total
            - np.log10(model.lexicon.symbol_counts[symbols]).sum()
        )
        symbol_log_prob = _reference_log_likelihood(model.network, symbols) / np.log(10)
        assert (
            score == pytest.approx(symbol_log_prob + emission_log_prob, rel=1e-4)
            and emission_log_prob < 1e-6
        )
    assert score_documents(create_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("n_partitions", [3, 64])
def test_network_learns_context_and_outperforms_unigram_baseline(spark, n_partitions):
    rng = random.Random(1)

    def make_sentence(get_closing_id=lambda pair_id: pair_id):
        pair_id = rng.randrange(4)
        return f"open{pair_id} {random_text(rng, 3, 5)} close{get_closing_id(pair_id)}"

    train_rows = [
        (doc_id, " ".join(make_sentence() for _ in range(40))) for doc_id in range(1500)
    ]
    model = train_language_model(
        create_docs_df(spark, train_rows).repartition(n_partitions)
    )
    matched = " ".join(make_sentence() for _ in range(100))
    mismatched = " ".join(
        make_sentence(lambda pair_id: 3 - pair_id) for _ in range(100)
    )
    scores = rows_by_key(
        score_documents(create_docs_df(spark, [(1, matched), (2, mismatched)]), model)
    )
    assert scores[1][3] > 0.6 * scores[1][2]
    assert (
        scores[1][3] > scores[2][3] + 50
    ), "a closing word depends on the word four places before it"


def test_vocabulary_meets_coverage_and_distinguishes_words_with_same_suffix(
    spark, monkeypatch
):
    rng = random.Random(2)

    def make_text(language):
        return " ".join(f"{language}{int(3000 ** rng.random()):04}" for _ in range(200))

    texts = [make_text(rng.choice("uv")) for _ in range(1000)]
    docs = create_docs_df(spark, list(enumerate(texts))).repartition(40)
    counts = Counter(" ".join(texts).split())
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 40)
    model = train_language_model(
        docs, LanguageModelConfig(coverage=0.95), max_broadcast=100
    )
    symbols = dict(
        zip(counts, model.lexicon.read(pa.array([" ".join(counts)]))[-1].tolist())
    )
    vocab_counts = [
        counts[word]
        for word in counts
        if symbols[word] not in model.lexicon.ending_symbols
    ]
    assert len(vocab_counts) > 3000 and sum(
        vocab_counts
    ) >= 0.95 * counts.total() > sum(vocab_counts) - min(
        vocab_counts
    ) * vocab_counts.count(
        min(vocab_counts)
    )

    held_out_scores = score_documents(
        create_docs_df(spark, [(1, make_text("u")), (2, make_text("v"))]), model
    ).collect()
    assert all(
        (row.score - row.base_score) / row.n_tokens > 0.8 * log10(2)
        for row in held_out_scores
    )
    with pytest.raises(ValueError, match="coverage"):
        train_language_model(docs, LanguageModelConfig(max_words=100))
