"""Tests for substring deduplication and the suffix automaton against brute-force n-gram counts."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from wattloom.llm.substring_dedup import drop_repeated_spans
from wattloom.llm.suffix_automaton import SuffixAutomaton

LETTERS = st.text("abc", max_size=12)
BROADCAST_OPTIONS = {"shard_bytes": 2000, "crowd": 4}
SHUFFLE_OPTIONS = BROADCAST_OPTIONS | {"max_broadcast_bytes": -1}


@given(st.lists(st.tuples(LETTERS, st.integers(1, 2)), max_size=4), LETTERS)
def test_matching_statistics_return_longest_repeat_lengths(passages, query):
    def is_repeated(substring: str) -> bool:
        occurrences = (
            n * text.startswith(substring, i)
            for text, n in passages
            for i in range(len(text))
        )
        return not substring or sum(occurrences) > 1

    assert list(SuffixAutomaton(passages).matching_statistics(query)) == [
        max(end - start for start in range(end + 1) if is_repeated(query[start:end]))
        for end in range(1, len(query) + 1)
    ]


def assert_matches_brute_force(
    spark, rows: list[tuple], width: int, options: dict
) -> None:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        )
        removed_positions = {i for start in starts for i in range(start, start + width)}
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[
            doc_id, len(words), len(removed_positions), remaining_words, "extra"
        ] += 1

    actual = drop_repeated_spans(documents(spark, rows), width, **options).collect()
    assert expected == Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)), row.key)
        for row in actual
    )


@pytest.mark.parametrize("options", [BROADCAST_OPTIONS, SHUFFLE_OPTIONS])
def test_removes_repeated_spans_and_keeps_near_misses(spark, options):
    texts = [
        generate_text("repeated row", 40),
        "ha " * 35,
        "ho " * 36,
        "tick tock " * 40,
    ]
    for length in (34, 35, 36, 120):
        passage = generate_text(length, length)
        texts += [
            f"{generate_text((length, n), n)} {passage}\n{generate_text((n, length), 9 - n)}"
            for n in range(9)
        ]
    texts += [
        f"{generate_text('own', 50)} between {generate_text('own', 50)} end",
        generate_text(120, 120).upper(),
    ]
    texts += [
        replace_random_words(generate_text("near", 5000), n, 40) for n in range(3)
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 35, options)


@pytest.mark.parametrize("options", [BROADCAST_OPTIONS, SHUFFLE_OPTIONS])
def test_removes_random_repeats_with_small_vocabulary(spark, options):
    rows = [
        (n // 2, generate_text(n, n, vocabulary=3).replace(".", "")) for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, 9, options | {"crowd": 60})


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = documents(spark, [(1, " a\tb\n\nx y z  c\n"), (2, "x\ny\nz")])
    first, second = drop_repeated_spans(docs, 3).orderBy("doc_id").collect()
    assert (first.text, first.spans, second.text) == (" a\tb\n\nc\n", [(2, 5)], "")


def test_empty_input(spark):
    assert drop_repeated_spans(documents(spark, [])).isEmpty()
