"""Tests for source mixing: targets match a reference reallocation and the schedule is balanced."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, get_final_plan, generate_text, split_words
from wattloom.llm.mixing import (
    compute_document_sizes,
    find_golden_ratio_step,
    mix_sources,
)
from wattloom.llm.queries import build_standard_mixture

BLOCK_SIZE = 16
WEIGHTS = {
    "big": 1.0,
    "mid": 2.0,
    "scarce": 5.0,
    "tight": 2.0,
    "wordless": 3.0,
    None: 1.0,
}
SOURCES = (
    ["big"] * 150
    + ["mid"] * 50
    + ["scarce"] * 3
    + ["tight"] * 22
    + [None] * 30
    + ["other"]
)
ROWS = [(n, generate_text(n, 10 + n % 40), source) for n, source in enumerate(SOURCES)]
ROWS += [
    ROWS[0],
    ROWS[201],
    (None, "no id", "scarce"),
    (900, None, "big"),
    (901, " ", "wordless"),
]


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    fixed_targets = {source: 0 for source in sizes if source not in weights}
    while True:
        uncapped = [source for source in sizes if source not in fixed_targets]
        scale = (sum(sizes.values()) - sum(fixed_targets.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return fixed_targets | {
                source: weights[source] * scale for source in uncapped
            }
        fixed_targets |= newly_capped


@pytest.fixture(scope="module")
def mixture(spark):
    weights_df = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight double"
    )
    return mix_sources(
        compute_document_sizes(documents(spark, ROWS)),
        weights_df,
        block_size=BLOCK_SIZE,
    )


@pytest.fixture(scope="module")
def usage(mixture):
    result = mixture.usage()
    rows = result.collect()
    assert "Python" not in get_final_plan(result)
    return rows


def test_each_source_meets_its_reallocated_target(usage):
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    targets = compute_expected_targets(sizes, WEIGHTS)
    assert targets["tight"] == 3 * sizes["tight"] and targets["other"] == 0
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = sampled_sizes[row.source] / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_schedule_fills_blocks_and_interleaves_sources_evenly(mixture):
    slots = defaultdict(list)
    for piece in mixture.schedule().orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    slot_sources = [pieces[0].source for pieces in slots.values()]
    partial_block_sources = [
        p[0].source
        for p in slots.values()
        if sum(piece.length for piece in p) != BLOCK_SIZE
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for source, total in Counter(slot_sources).items():
        deviations = (
            slot_sources[:n].count(source) - n * total / len(slot_sources)
            for n in range(len(slot_sources))
        )
        assert max(map(abs, deviations)) < 3


def test_corpus_repeats_whole_documents(spark, mixture, usage):
    docs = documents(spark, ROWS)
    corpus = mixture.corpus(docs)
    copy_counts = Counter(row.doc_id for row in corpus.collect())
    assert corpus.columns == docs.columns
    assert (copy_counts[201], copy_counts[None], copy_counts[900]) == (6, 3, 0)
    for row in usage:
        if row.size and row.doc_id not in (0, 201):
            assert abs(copy_counts[row.doc_id] - row.taken / row.size) <= 0.5


def test_standard_mixture_uses_code_point_order_and_is_deterministic(spark):
    sources = ["B", "a", "é", "￿", "🙂", None]
    rows = [
        (n, generate_text(n, 60_000 if n == 1 else 10_000), sources[n % 6])
        for n in range(24)
    ]
    first, second = (
        sorted(build_standard_mixture(documents(spark, rows, n)).usage().collect())
        for n in (1, 5)
    )
    assert first == second
    assert [row.target * 16 / 290_000 for row in first[:6]] == pytest.approx(
        [5, 2, 1] * 2
    )


@pytest.mark.parametrize("n_slots", [1, 2, 89, 30_030, 7_500_000_000])
def test_golden_ratio_step_is_coprime_with_slot_count(n_slots):
    assert math.gcd(find_golden_ratio_step(n_slots), n_slots) == 1
    assert abs(find_golden_ratio_step(n_slots) - n_slots * 0.6180339887498949) <= 33


def test_empty_input(spark):
    assert build_standard_mixture(documents(spark, [])).usage().isEmpty()
