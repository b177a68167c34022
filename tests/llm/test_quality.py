"""Tests for the quality rules and classifier. Low-quality texts are deliberately corrupted."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, with_edge_case_rows, split_words
from wattloom.llm import quality_classifier
from wattloom.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from wattloom.llm.quality_classifier import (
    FtrlParams,
    score_quality,
    train_quality_classifier,
)
from wattloom.llm.quality_rules import apply_quality_rules, learn_quality_rules

TEXT_CORRUPTIONS = {
    1: str.upper,
    3: lambda text: text.replace(" ", "## "),
    5: lambda text: text * 3,
}
ROWS = [
    (n, TEXT_CORRUPTIONS.get(n % 7, str)(generate_text(n, 40 + n % 50)))
    for n in range(420)
]


def labels(spark, n_labelled: int = 280):
    rows = [(n, int(n % 7 not in TEXT_CORRUPTIONS)) for n in range(n_labelled)]
    return spark.createDataFrame(
        [*rows, (None, 0), (300, None), (-1, 0)], "doc_id long, label int"
    )


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed, not failed


def test_counts_and_base_rules_match_reference(spark):
    boundary_text = f"a b c d e {generate_text(0, 40)} a b c d e"
    texts = [boundary_text, boundary_text.replace(". ", "", 1), "x " * 6, "x " * 5]
    texts.append("a\n \n \na\na \na")
    rows = with_edge_case_rows(
        [
            *texts,
            generate_text(1, 9),
            generate_text(1, 10),
            "#*$%&|<>!?",
            "b c d e",
            "a b c d e",
        ]
    )
    result = apply_quality_rules(documents(spark, rows), DecisionList())
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = result.select(
        "doc_id", "counts", *count_columns, "base_failed", "kept"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, "extra", *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_sequential_covering_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    model = learn_decision_list(
        {name: values[:3000] for name, values in features.items()}, noisy_labels[:3000]
    )
    predictions = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert (predictions == true_labels)[3000:].mean() > 0.985 and len(model.rules) <= 4
    assert any(
        {"a", "b"} <= {condition.statistic for condition in rule.tests}
        for rule in model.rules
    )


def test_rejected_by_reports_first_matching_rule(spark):
    rules = DecisionList(
        tuple(Rule((Threshold("n_words", True, n),)) for n in (30, 20))
    )
    docs = documents(spark, [(n, generate_text(n, n)) for n in (5, 20, 21, 31)])
    actual = apply_quality_rules(docs, rules).orderBy("doc_id").collect()
    reasons = [row.rejected_by for row in actual]
    assert reasons == ["n_words < 10", None, "n_words > 20", "n_words > 30"]


def test_learned_rules_generalize_to_unseen_documents(spark):
    docs = documents(spark, ROWS)
    result = apply_quality_rules(
        docs, learn_quality_rules(docs, labels(spark), max_examples=150)
    )
    assert all(
        row.kept == (row.doc_id % 7 not in TEXT_CORRUPTIONS) for row in result.collect()
    )


def test_ftrl_matches_published_update_rule():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    for _ in range(2):
        ftrl.learn(state, np.array([0, 2]), np.array([1, 0.1]), 1)
    weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5)
    gradient = 1 / (1 + math.exp(-weight)) - 1
    sigma = (math.hypot(0.5, gradient) - 0.5) / 0.5
    assert state[:, 0] == pytest.approx(
        [-0.5 + gradient - sigma * weight, 0.25 + gradient**2]
    )
    assert list(ftrl.weights(*state) > 0) == [True, False, False]


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_SHARD_EXAMPLES", 100)
    rows = with_edge_case_rows([text for _, text in ROWS])
    weights, repartitioned_weights = (
        train_quality_classifier(documents(spark, rows, n), labels(spark))
        for n in (1, 4)
    )
    assert (weights == repartitioned_weights).all()
    scored_rows = score_quality(documents(spark, rows), weights).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert all(
        (scores[n] >= 0.3) == (n % 7 not in TEXT_CORRUPTIONS) for n in range(280, 420)
    )


def test_missing_labels_or_empty_input_yield_default_models(spark):
    for docs in (documents(spark, ROWS[:3]), documents(spark, [])):
        rules = learn_quality_rules(docs, labels(spark, 0))
        assert (
            rules == DecisionList()
            and apply_quality_rules(docs, rules).count() == docs.count()
        )
        scored_df = score_quality(
            docs, train_quality_classifier(docs, labels(spark, 0))
        )
        assert [row.score for row in scored_df.collect()] == [0.5] * docs.count()
