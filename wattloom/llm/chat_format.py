"""Parse plain-text transcripts into chat turns with a hidden Markov model.

Each line has a hidden state: the role of its turn, and whether it starts that turn. A state emits
the line's speaker marker and a few structural features. Viterbi decoding combines these emissions
with the transition probabilities between speakers, so it can assign a role to an unseen marker and
distinguish a quoted "User:" from a real one. The turns are then rendered in one canonical
format.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    desc,
    format_string,
    inline,
    regexp_replace,
    transform,
)

from wattloom.llm.frames import Scratch, nest_columns, unnest_columns
from wattloom.llm.tasks import text_udf

ROLES = ("system", "user", "assistant", "tool")
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)
_SPEAKER_NAME_PATTERN = r"[^\W\d_]\w{0,15}(?: \w{1,8})?"
_MARKER_PATTERN = re.compile(
    rf"(?:\[({_SPEAKER_NAME_PATTERN})\]:?|<({_SPEAKER_NAME_PATTERN})>|\*\*({_SPEAKER_NAME_PATTERN}):\*\*|(?:#{{1,4}} )?({_SPEAKER_NAME_PATTERN}):)(?: |$)"
)
_OTHER = "(other)"


class _Line(NamedTuple):
    text: str
    content: str
    features: dict[str, str]


def _parse_lines(text: str | None) -> Iterator[_Line]:
    """Yield each line's raw text, its content without the speaker marker, and its features."""
    lines = text.split("\n") if text and not text.isspace() else []
    lines = [line.removesuffix("\r") for line in lines]
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    speakers = [
        marker[marker.lastindex].lower() if marker else "" for marker in markers
    ]
    speaker_counts = Counter(filter(None, speakers))
    in_code_block = False
    prev_ending = ""
    for line, marker, speaker in zip(lines, markers, speakers):
        content = line[marker.end() :] if marker else line
        ending = content.rstrip()[-1:]
        context = (
            "code"
            if in_code_block
            else {":": "announced", "": "gap"}.get(prev_ending, "text")
        )
        yield _Line(
            line,
            content,
            {
                "marker": speaker,
                "recurs": str(speaker_counts[speaker] > 1),
                "setting": context,
                "length": str(min(len(content).bit_length(), 12)),
                "ending": ending if ending in ".?!:" else "word",
            },
        )
        in_code_block = in_code_block != content.startswith("```")
        prev_ending = ending


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission log probabilities. `moves[-1]` is the initial distribution."""

    moves: np.ndarray
    emissions: dict[str, dict[str, np.ndarray]]

    def evidence(self, features: dict[str, str]) -> np.ndarray:
        """Return the emission log probability of a line's features for each state."""
        tables = self.emissions.items()
        return sum(
            (t.get(features[name], t[_OTHER]) for name, t in tables),
            np.zeros(_N_STATES),
        )

    def most_likely_states(self, log_emissions: list[np.ndarray]) -> list[int]:
        """Decode the state sequence with the Viterbi algorithm. Ties go to the lower state."""
        if not log_emissions:
            return []
        scores = self.moves[-1] + log_emissions[0]
        backpointers = np.empty((len(log_emissions) - 1, _N_STATES), np.int8)
        for step, log_emission in enumerate(log_emissions[1:]):
            path_scores = scores[:, None] + self.moves[:-1]
            backpointers[step] = path_scores.argmax(axis=0)
            scores = path_scores.max(axis=0) + log_emission
        states = [int(scores.argmax())]
        for prev_states in backpointers[::-1]:
            states.append(int(prev_states[states[-1]]))
        return states[::-1]


def _observe(texts: pa.Array, labelled_turns: pa.Array) -> Iterator[list[tuple]]:
    """Yield (feature, value, state) triples per transcript. Transitions use the feature `after`."""
    for text, turns in zip(texts.to_pylist(), labelled_turns.to_pylist()):
        role_by_start = {turn["line"]: turn["role"] for turn in turns or () if turn}
        observations = []
        prev_state = _N_STATES
        role = None
        for line_no, line in enumerate(_parse_lines(text)):
            role = role_by_start.get(line_no, role)
            state = (
                2 * ROLES.index(role) + (line_no not in role_by_start)
                if role in ROLES
                else None
            )
            if state is not None:
                observations += [
                    (name, value, state) for name, value in line.features.items()
                ]
                observations += (
                    [("after", str(prev_state), state)]
                    if prev_state is not None
                    else []
                )
            prev_state = state
        yield observations


def _log_probabilities(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=axis, keepdims=True))


def _build_smoothed_model(counts: dict[str, dict[str, np.ndarray]]) -> TranscriptModel:
    """Build a model with pseudo-counts, so a role's name starts its turn even without training."""
    states = np.arange(_N_STATES)
    is_start = states % 2 == 0
    transitions = (
        is_start | (states // 2 == np.arange(_N_STATES + 1)[:, None] // 2)
    ).astype(float)
    transitions[-1, 2 * ROLES.index("user")] += 1
    for prev_state, state_counts in counts.pop("after", {}).items():
        transitions[int(prev_state)] += state_counts

    marker_counts = counts["marker"]
    marker_counts[""] += 2 * ~is_start
    for role_idx, role in enumerate(ROLES):
        marker_counts[role][2 * role_idx] += 2
    # In each state, an unknown marker gets the mean count of the known markers.
    known_counts = [
        state_counts for name, state_counts in marker_counts.items() if name
    ]
    marker_counts[_OTHER] += sum(known_counts) / len(known_counts)

    emissions = {}
    for name, values in counts.items():
        values[_OTHER] += 0
        emissions[name] = dict(
            zip(values, _log_probabilities(np.stack([*values.values()]) + 0.01, 0))
        )
    return TranscriptModel(_log_probabilities(transitions, 1), emissions)


def fit_transcript_model(
    labelled_df: DataFrame, max_marker_pairs: int = 10_000
) -> TranscriptModel:
    """Fit the model on all rows, using `text` and `turns` (structs of `line` and `role`).

    `line` is the zero-based index of the turn's first line. Turns with a null or unknown role are
    ignored. Only the `max_marker_pairs` most frequent (marker, state) pairs are kept; the other
    features have fixed cardinality.
    """
    extract_udf = text_udf(
        _observe, "array<struct<feature string, value string, state int>>"
    )
    with Scratch(labelled_df.sparkSession) as scratch:
        observations_df = labelled_df.select(inline(extract_udf("text", "turns")))
        counts_df = scratch.table(
            observations_df.groupBy("feature", "value", "state").count()
        )
        markers_df = counts_df.filter("feature = 'marker'").orderBy(
            desc("count"), "value", "state"
        )
        rows = (
            markers_df.limit(max_marker_pairs)
            .union(counts_df.filter("feature != 'marker'"))
            .collect()
        )
    counts = defaultdict(lambda: defaultdict(lambda: np.zeros(_N_STATES)))
    for feature, value, state, count in sorted(rows):
        counts[feature][value][state] = count
    return _build_smoothed_model(counts)


def render_turns(turns: Column) -> Column:
    """Render structs of `role` and `content` as ChatML, escaping delimiters in the content."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        return format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def format_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse `text` into `turns` (structs of `line`, `role` and `content`) and a ChatML `chat`.

    Every line belongs to exactly one turn. Each turn's marker and surrounding whitespace are
    stripped. Null or blank text yields no turns and an empty chat. Rows are parsed independently
    with no shuffle, so duplicate rows get the same result. Other columns are preserved unless they
    share a name with an output column.
    """

    def parse_turns(texts: pa.Array) -> Iterator[list[tuple]]:
        for text in texts.to_pylist():
            lines = list(_parse_lines(text))
            states = model.most_likely_states(
                [model.evidence(line.features) for line in lines]
            )
            turns = []
            for line_no, (line, state) in enumerate(zip(lines, states)):
                if state % 2:
                    turns[-1][-1].append(line.text)
                else:
                    turns.append((line_no, ROLES[state // 2], [line.content]))
            yield [
                (line_no, role, "\n".join(parts).strip())
                for line_no, role, parts in turns
            ]

    turns = text_udf(
        parse_turns, "array<struct<line int, role string, content string>>"
    )("text")
    nested_df = nest_columns(transcripts_df, turns=turns)
    return unnest_columns(
        nested_df, turns=nested_df["turns"], chat=render_turns(nested_df["turns"])
    )
