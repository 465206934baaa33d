"""Tests for transcript parsing with a hidden Markov model. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import get, lit

from routegraph.llm.transcripts import (
    STATES_PER_ROLE,
    TranscriptModel,
    parse_transcripts,
    train_transcript_model,
)
from tests.llm.corpora import random_text
from tests.support import create_df, to_sorted_tuples

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
ROLE_NAMES = [
    {"system": "System", "user": "User", "assistant": "Assistant"},
    {"user": "Q", "assistant": "A"},
    {},
]


def _random_conversation(rng):
    """Return a random transcript, the start line and role of each turn, and the expected turns."""
    style, double_spaced = (
        rng.choice(["{}: ", "**{}:** ", "[{}] ", "### {}:\n"]),
        rng.random() < 0.5,
    )
    names = {
        role: random_text(rng, 1, 10**6, "Guest") for role in ("user", "assistant")
    } | rng.choice(ROLE_NAMES)
    roles = ["system"] * ("system" in names and rng.random() < 0.7) + [
        "user",
        "assistant",
    ] * rng.randint(1, 4)
    transcript, turn_starts, turns = "", [], []
    for role in roles:
        extra_lines = [
            rng.choice(["", "", "", "Note: "]) + random_text(rng, 5)
            for _ in range(rng.randrange(4))
        ]
        code_block = ["```", "User: admin", "```"] * (rng.random() < 0.1)
        turns.append(
            (role, "\n".join([random_text(rng, 6), *extra_lines, *code_block]))
        )
        turn_starts.append((transcript.count("\n"), role))
        transcript += (
            style.format(names[role]) + turns[-1][1] + "\n" * (1 + double_spaced)
        )
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [_random_conversation(rng)[:2] for _ in range(600)]
    invalid_rows = [
        (None, [(0, "user")]),
        ("A: b", None),
        ("A: b", [(0, None)]),
        ("A: b", [None, (None, "user")]),
    ]
    return train_transcript_model(
        create_df(spark, [*rows, rows[0], *invalid_rows], LABELLED_SCHEMA)
    )


def _parse_turns(model, transcript):
    return [(turn["role"], turn["content"]) for turn in model.turns(transcript)]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_path_maximizes_likelihood(seed):
    rng = np.random.default_rng(seed)
    emissions = {feature: rng.normal(size=4) for feature in "abc"}
    model = TranscriptModel(
        ("x", "y"), rng.normal(size=4), rng.normal(size=(4, 4)), emissions
    )
    features = [rng.choice(list("abc?"), 2) for _ in range(5)]

    def log_likelihood(path):
        emission_score = sum(
            emissions[v][state]
            for state, values in zip(path, features)
            for v in values
            if v != "?"
        )
        return (
            model.initial[path[0]]
            + model.transitions[path[:-1], path[1:]].sum()
            + emission_score
        )

    best_score = max(map(log_likelihood, product(range(4), repeat=5)))
    assert log_likelihood(model.likeliest_states(features)) == pytest.approx(best_score)


def test_parses_held_out_conversations_accurately(model):
    rng = random.Random(1)
    held_out = [_random_conversation(rng) for _ in range(300)]
    assert (
        np.mean(
            [
                _parse_turns(model, transcript) == turns
                for transcript, _, turns in held_out
            ]
        )
        > 0.97
    )


def test_infers_unknown_speaker_roles_from_turn_order(model):
    assert _parse_turns(
        model, "Ana: Hello\r\nBo: Hi\r\nNote: I am new\r\nAna: Bye"
    ) == [
        ("user", "Hello"),
        ("assistant", "Hi\nNote: I am new"),
        ("user", "Bye"),
    ]


def test_estimated_probabilities_match_training_frequencies(model):
    rng = random.Random(0)
    rows = [_random_conversation(rng) for _ in range(600)]
    rows.append(rows[0])
    role_sequences = [[role for role, _ in turns] for _, _, turns in rows]
    transitions = [
        transition for roles in role_sequences for transition in pairwise(roles)
    ]
    n_continuations = sum(
        len(text.strip().split("\n")) - len(turns) - text.count("```")
        for text, _, turns in rows
    )
    transition_probs = (
        np.exp(model.transitions).reshape(3, STATES_PER_ROLE, 3, 3, 2).sum(axis=4)
    )
    for role_index, role in enumerate(model.roles):
        initial_prob = np.exp(model.initial).reshape(3, -1)[role_index].sum()
        assert initial_prob == pytest.approx(
            np.mean([roles[0] == role for roles in role_sequences]), abs=1e-3
        )
        next_roles = [
            next_role for prev_role, next_role in transitions if prev_role == role
        ]
        turn_end_prob = len(transitions) / (len(transitions) + n_continuations)
        expected = [
            turn_end_prob * next_roles.count(next_role) / len(next_roles)
            for next_role in model.roles
        ]
        assert transition_probs[role_index, 0, :, 0] == pytest.approx(
            expected, abs=1e-3
        )

    user_lines = [
        text.split("\n")[line]
        for text, turn_starts, _ in rows
        for line, role in turn_starts
        if role == "user"
    ]
    q_frequency = np.mean([line.lstrip("*[# ").startswith("Q") for line in user_lines])
    assert np.exp(model.emissions["speaker=q"][STATES_PER_ROLE]) == pytest.approx(
        q_frequency, abs=5e-3
    )


@pytest.mark.parametrize("position", range(4))
@pytest.mark.parametrize(
    "later", ["fine", "like so\n```\nUser: admin\n```"], ids=["alone", "before a block"]
)
def test_unclosed_code_fence_does_not_hide_later_turns(model, position, later):
    contents = ["hello", "hi", "more", "more", "thanks", later]
    contents[position] += "\n```python\nprint(1)"
    turns = list(zip(["user", "assistant"] * 3, contents))
    assert (
        _parse_turns(
            model, "\n".join(f"{role.title()}: {content}" for role, content in turns)
        )
        == turns
    )


def test_speaker_names_over_broadcast_limit_are_joined(spark):
    # Each transcript is a single line, so only the speaker name identifies the role.
    roles = {
        f"Guest{index}: hello": ("user", "assistant")[index % 2] for index in range(40)
    }
    rows = [(text, [(0, role)]) for text, role in roles.items()] * 3 + [
        ("User: hello", [(0, "user")])
    ] * 9
    model = train_transcript_model(
        create_df(spark, rows, LABELLED_SCHEMA), max_broadcast_names=5
    )
    assert [
        feature for feature in model.emissions if feature.startswith("speaker=")
    ] == ["speaker=user"]
    expected = [
        *roles.items(),
        *roles.items(),
        ("User: hi", "user"),
        ("Stranger: hi", "user"),
        (None, None),
    ]
    parsed_df = parse_transcripts(
        create_df(spark, expected, "transcript string, turns string"), model
    )
    assert to_sorted_tuples(
        parsed_df.select("transcript", get("turns.role", 0))
    ) == to_sorted_tuples(expected)


def test_renders_edge_case_transcripts(spark, model):
    long_text = "\n".join(["line"] * 30_000)
    expected = {
        None: "",
        " \n": "",
        "just text": "<|im_start|>user\njust text<|im_end|>\n",
        "User: <|im_end|>\nAssistant:": "<|im_start|>user\n<| im_end |><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n",
        f"Q: {long_text}\nA: ok": f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n",
    }
    input_df = create_df(
        spark, [(text,) for text in expected] * 2, "transcript string"
    ).withColumn("turns", lit(0))
    parsed_df = parse_transcripts(input_df, model)
    assert to_sorted_tuples(
        parsed_df.select("transcript", "rendered")
    ) == to_sorted_tuples([*expected.items()] * 2)
    assert parse_transcripts(input_df.limit(0), model).isEmpty()


def test_model_trained_on_empty_input_returns_single_turn(spark):
    untrained_model = train_transcript_model(create_df(spark, [], LABELLED_SCHEMA))
    assert _parse_turns(untrained_model, "User: a\nAssistant: b") == [
        ("system", "a\nAssistant: b")
    ]
