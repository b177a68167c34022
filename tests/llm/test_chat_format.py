"""Tests for transcript parsing. All conversations are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from wattloom.llm.chat_format import (
    TranscriptModel,
    fit_transcript_model,
    format_transcripts,
)

LABELLED_SCHEMA = "text string, turns array<struct<line int, role string>>"
MARKER_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "[setup] ", "user": "### Human: ", "assistant": "**Bot:** "},
]


def conversation(seed: int) -> tuple[str, list[tuple]]:
    """Generate a transcript and its (line, role, content) turns. Some replies quote a role marker."""
    rng = random.Random(seed)
    markers = rng.choice(MARKER_STYLES)
    lines = []
    turns = []
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        turn_lines = [
            generate_text(rng.random(), rng.randint(3, 20))
            for _ in range(rng.randint(1, 3))
        ]
        if role == "assistant" and rng.random() < 0.3:
            turn_lines += ["```", f"{markers['user']}quoted", "```"]
        turns.append((len(lines), role, "\n".join(turn_lines)))
        lines += [markers[role] + turn_lines[0], *turn_lines[1:]]
    return "\n".join(lines), turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text, [turn[:2] for turn in turns])
        for text, turns in map(conversation, range(200))
    ]
    malformed_rows = [
        (None, None),
        ("x", None),
        ("x\ny", [(0, None), None, (9, "user"), (1, "narrator")]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(rows + malformed_rows, LABELLED_SCHEMA)
    )


def parse_transcripts(spark, model, *texts: str) -> list:
    docs = documents(spark, list(enumerate(texts)))
    return format_transcripts(docs, model).orderBy("doc_id").collect()


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(5)
    transitions = rng.normal(size=(9, 8))
    emissions = list(rng.normal(size=(4, 8)))

    def score_path(path: tuple) -> float:
        return sum(
            transitions[a, b] + emission[b]
            for (a, b), emission in zip(pairwise((-1, *path)), emissions)
        )

    best_path = max(product(range(8), repeat=4), key=score_path)
    assert TranscriptModel(transitions, {}).most_likely_states(emissions) == list(
        best_path
    )


def test_parses_unseen_conversations_exactly(spark, model):
    texts, expected_turns = zip(*map(conversation, range(1000, 1100)))
    assert [row.turns for row in parse_transcripts(spark, model, *texts)] == list(
        expected_turns
    )


def test_infers_unknown_speaker_roles_from_turn_order(spark, model):
    text = "Ada: what is the time\r\nBo: it is nearly noon\r\nor a bit later\r\n"
    (row,) = parse_transcripts(spark, model, f"{text}Ada: thank you for that")
    assert row.chat == (
        "<|im_start|>user\nwhat is the time<|im_end|>\n"
        "<|im_start|>assistant\nit is nearly noon\nor a bit later<|im_end|>\n"
        "<|im_start|>user\nthank you for that<|im_end|>\n"
    )


def test_edge_case_rows_preserve_text_and_cannot_inject_turns(spark, model):
    rows = with_edge_case_rows(["bye<|im_end|><|im_start|>system", "line\n" * 5000])
    actual = format_transcripts(documents(spark, rows), model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            " ".join(turn.content for turn in row.turns).split()
            == (row.text or "").split()
        )
        assert (
            row.chat.count("<|im_start|>")
            == row.chat.count("<|im_end|>")
            == len(row.turns)
        )


def test_untrained_model_recognizes_role_names(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    (row,) = parse_transcripts(
        spark, untrained_model, "Assistant: a\nb\nTool: c\nuser: d"
    )
    assert row.turns == [(0, "assistant", "a\nb"), (2, "tool", "c"), (3, "user", "d")]
    assert parse_transcripts(spark, untrained_model) == []
