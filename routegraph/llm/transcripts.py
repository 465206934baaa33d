"""Parse raw chat transcripts into canonical turns using a hidden Markov model over their lines.

Each line starts a turn for some role, continues a turn, or is inside a turn's code block. Its observed
features are the speaker marker's name and style, the presence of a code fence, and the surrounding layout.
The model is estimated from counts over labelled transcripts, and Viterbi decoding finds the most likely
state sequence for a new transcript. This lets it infer an unknown speaker's role from turn order and avoid
mistaking a line such as ``Note: ...`` inside a turn for a speaker marker.

Whether a fence opens a code block is also part of the hidden state. A block must close within its turn,
so an unclosed fence is treated as plain text and does not absorb later turns.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    transform,
)

from routegraph.llm.lookups import find_count_cutoff
from routegraph.llm.tasks import add_columns, broadcast_model, text_or_empty
from routegraph.plans.joins import skew_join
from routegraph.plans.scratch import checkpoint, discard

ROLES = ("system", "user", "assistant")
# Speaker names have unbounded cardinality, so broadcast only the most frequent and join the rest.
MAX_BROADCAST_NAMES = 100_000
# Line kinds. A state combines a role, a line kind, and whether a code block is open after the line.
OPENS, CONTINUES, CODE = range(3)
STATES_PER_ROLE = 6

_LINE_END = re.compile(r"\r\n|\r|\n")
_MARKER = re.compile(
    r"""
    (?P<time> \[?\d{1,2}:\d\d(?::\d\d)?\]?[ ] )?
    (?P<open> \#{1,6}[ ] | \*\* | <\| | [\[<] )?
    (?P<name> [^\W\d_][\w-]{0,23} (?:[ ][\w-]{1,23})? )
    (?P<close> :\*\* | \*\*: | : | (?(open) (?:\|> | [\]>]:?) | (?!)) )
    (?:[ ]|$)
    """,
    re.VERBOSE,
)
_SMOOTHING = 1e-4
# State-independent pseudocount added to each feature value, which limits the influence of rare names.
_NEUTRAL_PSEUDOCOUNT = 1
_SPEAKER_PREFIX = "speaker="
_FENCE = "fence=yes"
_NO_FENCE = "fence=no"
_LAST = "last"
# State masks per feature value: for each line kind, one flag for no open code block after it and one for an open block.
_ALLOWED_STATES = {
    _FENCE: (1, 1, 1, 1, 1, 0),
    _NO_FENCE: (1, 0, 1, 0, 0, 1),
    _LAST: (1, 0, 1, 0, 1, 0),
}


def featurize_lines(transcript: str) -> Iterator[tuple[str, int, tuple[str, ...]]]:
    """Yield each line, the length of its candidate speaker marker, and its features."""
    first_style = None
    spacing = "unknown"
    prev_line = None
    for line in _LINE_END.split(transcript.strip("\r\n")) if transcript.strip() else ():
        position = (
            "first"
            if prev_line is None
            else "after_text" if prev_line.strip() else "after_blank"
        )
        if marker := _MARKER.match(line):
            style = f"{'time ' if marker['time'] else ''}{marker['open'] or ''}name{marker['close']}"
            first_style = first_style or style
            kind = "usual_marker" if style == first_style else "other_marker"
            marker_features = _SPEAKER_PREFIX + marker["name"].lower(), f"style={style}"
        else:
            kind = "plain" if line.strip() else "blank"
            marker_features = ()
        fence = _FENCE if line.count("```") % 2 else _NO_FENCE
        yield line, marker.end() if marker else 0, (
            f"line={kind} {position} {spacing}",
            fence,
            *marker_features,
        )
        if kind == "usual_marker" and prev_line is not None and spacing != "spaced":
            spacing = "dense" if prev_line.strip() else "spaced"
        prev_line = line


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities, with states indexed as ``STATES_PER_ROLE * role + 2 * kind + block_is_open``.

    ``rare_names (value, seen)`` holds per-state counts for any speaker names left out of ``emissions``.
    ``all_names`` holds the per-state totals over all names, used to normalize those counts.
    """

    roles: tuple[str, ...]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: Mapping[str, np.ndarray]
    all_names: np.ndarray | None = None
    rare_names: DataFrame | None = None

    def knowing(self, rare_names: list[dict] | None) -> TranscriptModel:
        """Return the model extended with emission probabilities for the given ``rare_names`` rows."""
        if not rare_names:
            return self
        rare_emissions = {
            row["value"]: _emission_log_probs(row["value"], row["seen"], self.all_names)
            for row in rare_names
        }
        return replace(self, emissions=ChainMap(rare_emissions, self.emissions))

    def likeliest_states(self, features: Sequence[Sequence[str]]) -> list[int]:
        """Return the Viterbi path. Unknown feature values are ignored, and ties go to the earlier role."""
        scores, backpointers = self.initial, []
        for line_idx, values in enumerate(features):
            if line_idx:
                candidate_scores = scores[:, None] + self.transitions
                scores = candidate_scores.max(axis=0)
                backpointers.append(candidate_scores.argmax(axis=0))
            scores = sum(
                (self.emissions[value] for value in values if value in self.emissions),
                scores,
            )
        path = [int((scores + self.emissions.get(_LAST, 0)).argmax())]
        for prev_states in reversed(backpointers):
            path.append(int(prev_states[path[-1]]))
        return path[::-1][: len(features)]

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """Return each turn's role and content, stripped of the speaker marker and surrounding blank lines."""
        lines = list(featurize_lines(transcript))
        states = self.likeliest_states([features for _, _, features in lines])
        turn_starts = [
            i for i, state in enumerate(states) if state % STATES_PER_ROLE // 2 == OPENS
        ]
        return [
            {
                "role": self.roles[states[start] // STATES_PER_ROLE],
                "content": "\n".join(line for line, _, _ in lines[start:end])[
                    lines[start][1] :
                ].strip("\n"),
            }
            for start, end in pairwise([*turn_starts, len(lines)])
        ]


def _extract_observations(
    transcript: str, openings: list[dict] | None, roles: Sequence[str]
) -> list[tuple[str, int]]:
    """Return ``(value, state)`` pairs for each line's features and for the role preceding each turn.

    Fences within a turn are paired into code blocks; an unmatched fence does not open one.
    """
    role_by_line = {turn["line"]: turn["role"] for turn in openings or () if turn}
    if 0 not in role_by_line or not set(role_by_line.values()) <= set(roles):
        return []
    lines, observations, prev_role = (
        [features for _, _, features in featurize_lines(transcript)],
        [],
        "",
    )
    for start, end in pairwise(
        [*(i for i in range(len(lines)) if i in role_by_line), len(lines)]
    ):
        n_fences = sum(_FENCE in features for features in lines[start:end])
        is_open = False
        for offset, features in enumerate(lines[start:end]):
            kind = CODE if is_open else CONTINUES if offset else OPENS
            if _FENCE in features:
                n_fences, is_open = n_fences - 1, not is_open and n_fences > 1
            state = (
                STATES_PER_ROLE * roles.index(role_by_line[start]) + 2 * kind + is_open
            )
            observations += [
                (value, state)
                for value in (
                    features if offset else (f"before={prev_role}", *features)
                )
            ]
        prev_role = role_by_line[start]
    return observations


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize each row of counts to probabilities, smoothed so that none is zero."""
    probs = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1) + _SMOOTHING
    return probs / probs.sum(axis=-1, keepdims=True)


def _pool_counts(value: str, counts: Sequence[float]) -> np.ndarray:
    """Pool counts across states that share an emission distribution (parameter tying).

    Fences are independent of the role, and other features depend on it only on a turn's first line.
    Otherwise, small per-line differences would accumulate over a long turn and outweigh its speaker marker.
    """
    by_state = np.reshape(counts, (-1, 3, 2))
    if value in (_FENCE, _NO_FENCE):
        return np.tile(by_state.sum(axis=0).ravel(), len(by_state))
    by_kind = by_state.sum(axis=2)
    by_kind[:, CONTINUES:] = by_kind[:, CONTINUES:].sum(axis=0)
    return by_kind.repeat(2)


def _emission_log_probs(
    value: str, state_counts: Sequence[float], feature_totals: Sequence[float]
) -> np.ndarray:
    probs = _pool_counts(value, state_counts) / (
        _pool_counts(value, feature_totals) + _SMOOTHING
    )
    shrinkage = _NEUTRAL_PSEUDOCOUNT / (_NEUTRAL_PSEUDOCOUNT + sum(state_counts))
    return np.log((1 - shrinkage) * probs + shrinkage * probs.mean())


def _estimate_model(
    counts: dict[str, list], totals: dict[str, list], roles: tuple[str, ...]
) -> TranscriptModel:
    """Estimate the HMM from the per-state ``counts`` of each value and ``totals`` of each feature."""
    shape = (len(roles), 3, 2)
    zeros = np.zeros(STATES_PER_ROLE * len(roles))
    line_counts = np.reshape(totals.get("fence", zeros), shape).sum(axis=0)
    turn_counts = np.reshape(
        [counts.pop(f"before={role}", zeros) for role in ("", *roles)], (-1, *shape)
    ).sum(axis=(2, 3))
    (p_first_role, *p_next_role), p_block_open = _normalize_counts(
        turn_counts
    ), _normalize_counts(line_counts)
    p_end, p_continue = _normalize_counts(
        np.array([turn_counts[1:].sum(), line_counts[CONTINUES].sum()])
    )

    initial = np.zeros(shape)
    transitions = np.zeros(shape + shape)
    initial[:, OPENS] = np.outer(p_first_role, p_block_open[OPENS])
    for role, outgoing in enumerate(transitions):
        outgoing[:, 0, :, OPENS] = p_end * np.outer(
            p_next_role[role], p_block_open[OPENS]
        )
        outgoing[:, 0, role, CONTINUES] = p_continue * p_block_open[CONTINUES]
        outgoing[:, 1, role, CODE] = p_block_open[CODE]

    emissions = {
        value: _emission_log_probs(value, state_counts, totals[value.partition("=")[0]])
        for value, state_counts in counts.items()
    }
    # If the training data has no fences, assume that a fence outside a code block is rare.
    emissions.setdefault(
        _FENCE,
        np.log(np.tile(_ALLOWED_STATES[_NO_FENCE], len(roles)) * (_SMOOTHING - 1) + 1),
    )
    with np.errstate(divide="ignore"):
        for value, mask in _ALLOWED_STATES.items():
            emissions[value] = emissions.get(value, 0) + np.log(
                np.tile(mask, len(roles))
            )
        log_probs = np.log(initial).ravel(), np.log(transitions).reshape(len(zeros), -1)
    return TranscriptModel(
        roles, *log_probs, emissions, np.array(totals.get("speaker", zeros))
    )


def train_transcript_model(
    labelled: DataFrame,
    roles: Sequence[str] = ROLES,
    max_broadcast_names: int = MAX_BROADCAST_NAMES,
) -> TranscriptModel:
    """Train a model on all rows of ``labelled (transcript, openings)``, keeping every speaker name.

    ``openings`` lists ``(line, role)`` for the first line of each turn. Line numbers are zero-based and
    start at the first non-empty line. A row is skipped if its transcript is null, no turn starts at line 0,
    or it has a role not in ``roles``. Duplicate rows are counted each time. A model trained on no rows
    parses every transcript as a single turn with the first role.
    """
    roles, states = tuple(roles), range(STATES_PER_ROLE * len(roles))

    def extract_batch_observations(
        transcripts: pa.Array, openings: pa.Array
    ) -> list[list]:
        return [
            [
                _extract_observations(*row, roles)
                for row in zip(transcripts.to_pylist(), openings.to_pylist())
            ]
        ]

    schema = "events array<struct<value: string, state: int>>"
    observations = add_columns(
        labelled,
        schema,
        extract_batch_observations,
        text_or_empty("transcript"),
        "openings",
    )
    state_counts = array(*(count_if(col("state") == state) for state in states))
    by_value = observations.select(inline("events")).groupBy("value")
    counts = checkpoint(
        by_value.agg(state_counts.alias("seen"), count("*").alias("n")),
        free_shuffles=True,
    )
    by_feature = counts.groupBy(substring_index("value", "=", 1))
    totals = dict(
        by_feature.agg(
            array(*(F.sum(col("seen")[state]) for state in states))
        ).collect()
    )

    is_name = col("value").startswith(_SPEAKER_PREFIX)
    cutoff = find_count_cutoff(counts.filter(is_name), "n", max_broadcast_names)
    is_rare = is_name & (col("n") <= cutoff)
    model = _estimate_model(
        dict(counts.filter(~is_rare).drop("n").collect()), totals, roles
    )
    if cutoff:
        return replace(model, rare_names=counts.filter(is_rare).drop("n"))
    discard(counts)
    return model


def render_turns(turns: Column) -> Column:
    """Render an array of ``(role, content)`` as ChatML, escaping control tokens in the content."""

    def render(turn: Column) -> Column:
        content = regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        return concat_ws(
            "",
            lit("<|im_start|>"),
            turn["role"],
            lit("\n"),
            content,
            lit("<|im_end|>\n"),
        )

    return array_join(transform(turns, render), "")


def _join_rare_names(
    df: DataFrame, model_bc: Broadcast, rare_names: DataFrame
) -> DataFrame:
    """Set ``turns`` to the ``rare_names`` rows matching each transcript, without shuffling frequent names."""

    def find_unknown_names(transcripts: pa.Array) -> list[list]:
        featurized = (
            featurize_lines(transcript) for transcript in transcripts.to_pylist()
        )
        value_sets = (
            {value for _, _, features in lines for value in features}
            for lines in featurized
        )
        return [
            [
                [
                    v
                    for v in values
                    if v.startswith(_SPEAKER_PREFIX)
                    and v not in model_bc.value.emissions
                ]
                for values in value_sets
            ]
        ]

    join_key = sha2(text_or_empty("transcript"), 256)
    unknown_names = add_columns(
        df.select("transcript"),
        "names array<string>",
        find_unknown_names,
        text_or_empty("transcript"),
    )
    lookup_keys = unknown_names.select(
        join_key.alias("rendered"), explode("names").alias("value")
    ).distinct()
    matches = (
        skew_join(lookup_keys, rare_names, "value")
        .groupBy("rendered")
        .agg(collect_list(struct("value", "seen")))
    )
    keyed = df.drop("turns").withColumn("rendered", join_key)
    return skew_join(keyed, matches.toDF("rendered", "turns"), "rendered", "left").drop(
        "rendered"
    )


def parse_transcripts(df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse ``transcript`` into ``turns (role, content)`` and add their ChatML form as ``rendered``.

    A shuffle is needed only if the model has rare names that are not broadcast. Each transcript is parsed
    independently and in full, so duplicate rows get the same result. Line endings are normalized to LF.
    A null or blank transcript has no turns and renders as an empty string. Existing ``turns`` and
    ``rendered`` columns are replaced. Empty input produces empty output.
    """
    model_bc = broadcast_model(df.sparkSession, replace(model, rare_names=None))
    if model.rare_names is None:
        df = df.withColumn("turns", lit(None).cast("string"))
    else:
        df = _join_rare_names(df, model_bc, model.rare_names)

    def parse_batch(transcripts: pa.Array, rare_names: pa.Array) -> list[list]:
        row_models = map(model_bc.value.knowing, rare_names.to_pylist())
        return [
            [
                row_model.turns(transcript)
                for row_model, transcript in zip(row_models, transcripts.to_pylist())
            ]
        ]

    schema = "turns array<struct<role: string, content: string>>"
    parsed = add_columns(df, schema, parse_batch, text_or_empty("transcript"), "turns")
    return parsed.withColumn("rendered", render_turns(col("turns")))
