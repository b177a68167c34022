"""Tests for the license scan against brute-force containment for every document and template."""

import re

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    get_final_plan,
    generate_text,
    with_edge_case_rows,
)
from wattloom.llm.license_notices import NOTICES
from wattloom.llm.license_scan import Banding, scan_licenses

TEMPLATES = [(name, text) for name, texts in NOTICES.items() for text in texts]


def build_shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_notices_regardless_of_position_and_formatting(spark):
    texts = [
        TEMPLATES[0][1],
        "all rights are reserved",
        f"{generate_text(0, 30_000)} all rights reserved",
    ]
    for i, (_, notice) in enumerate(TEMPLATES):
        commented = notice.upper().replace(" ", "\n// ", 4)
        for offset, variant in enumerate(
            [notice, commented, notice, replace_random_words(notice, i, 1)]
        ):
            texts.append(
                f"{generate_text(i, offset)} {variant} {generate_text(offset, i % 5)}"
            )
        texts.append(notice[: len(notice) // 2])
    rows = with_edge_case_rows(texts)

    expected = {}
    for doc_id, text in rows:
        doc_shingles = build_shingle_set(text)
        for name, notice in TEMPLATES:
            containment = len(build_shingle_set(notice) & doc_shingles) / len(
                build_shingle_set(notice)
            )
            if containment >= expected.get((doc_id, name), 0.8):
                expected[doc_id, name] = containment

    result = scan_licenses(documents(spark, rows))
    actual = result.collect()
    assert {(row.doc_id, row.license): row.containment for row in actual} == expected
    assert len(actual) == len(expected) and min(expected.values()) < 1
    assert "Python" not in get_final_plan(
        result
    ) and "NestedLoop" not in get_final_plan(result)


def test_custom_templates_with_multi_row_bands(spark):
    template = generate_text("terms", 60)
    docs = documents(
        spark,
        [
            (1, f"{generate_text(1, 17)} {replace_random_words(template, 1, 2)}"),
            (2, generate_text(2, 80)),
        ],
    )
    result = scan_licenses(
        docs, {"house": [template]}, 0.85, Banding(window=8, stride=4, rows=2)
    )
    assert [(row.doc_id, row.license) for row in result.collect()] == [(1, "house")]


def test_band_count_is_minimal_for_shortest_template():
    banding = Banding()
    assert banding.least_similarity(1, 0.8) == 1 / 4
    assert (
        0.75 ** banding.n_bands(1 / 4)
        <= banding.max_miss
        < 0.75 ** (banding.n_bands(1 / 4) - 1)
    )


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"short": ["public domain"]})
