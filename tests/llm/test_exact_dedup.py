"""Tests for exact deduplication against a dict-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, get_final_plan, with_edge_case_rows
from wattloom.llm.exact_dedup import find_exact_duplicates

ROWS = with_edge_case_rows(
    ["a b", "a\t\n b", "a b ", "A b", "a b", "a\x0bb", *["hot"] * 60]
)


def expected_rows() -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "partitions, bits, rounds", [(1, 2, 0), (11, 1, 4), (11, 2, 2)]
)
def test_keeps_min_id_for_any_merge_tree(spark, partitions, bits, rounds):
    result = find_exact_duplicates(documents(spark, ROWS, partitions), bits)
    assert Counter(map(tuple, result.collect())) == expected_rows()
    plan = get_final_plan(result)
    assert plan.count("REPARTITION_BY_COL") == rounds and "Python" not in plan


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result = find_exact_duplicates(documents(spark, ROWS), digest=lambda _: lit("00"))
    assert Counter(row[:4] for row in result.collect()) == Counter(
        row[:4] for row in expected_rows().elements()
    )


def test_prefers_row_with_non_null_id(spark):
    result = find_exact_duplicates(documents(spark, [(None, "a"), (7, "a")]))
    assert {row[:4] for row in result.collect()} == {
        (None, 7, 2, False),
        (7, 7, 2, True),
    }


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
