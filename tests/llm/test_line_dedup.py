"""Tests for line deduplication, using lines at and just below the frequency threshold."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, with_edge_case_rows
from wattloom.llm.line_dedup import drop_shared_lines

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize("max_broadcast", [0, 100])


@WITH_AND_WITHOUT_BROADCAST
def test_drops_only_lines_meeting_document_frequency_threshold(spark, max_broadcast):
    cases = {
        "twice\nMenu\n\nfirst": ("twice\n\nfirst", 1),
        " MENU\t\r\ntwice\ntwice\n\nmenu\nÉ": ("twice\ntwice\n\nÉ", 2),
        "menu": ("", 1),
        "\nme nu\né\n": ("\nme nu\né\n", 0),
        "é\n menu\nmenu\n": ("é\n menu\n", 1),
    }
    rows = with_edge_case_rows(list(cases))
    result = drop_shared_lines(documents(spark, rows), 3, max_broadcast)
    actual = result.select(
        "doc_id", "n_lines", "text", "n_dropped", "key", "`a.b`"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            (text or "").count("\n") + 1,
            *cases.get(text, (text or "", 0)),
            "extra",
            "extra",
        )
        for doc_id, text in rows
    )


@WITH_AND_WITHOUT_BROADCAST
def test_rows_with_duplicate_ids_are_processed_separately(spark, max_broadcast):
    result = drop_shared_lines(
        documents(spark, [(1, "a\nb"), (1, "c\na")]), 2, max_broadcast
    )
    assert sorted(row.text for row in result.collect()) == ["b", "c"]


def test_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).isEmpty()


def get_python_output_bytes(plan) -> int:
    """Return the total bytes received from Python workers in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_python_output_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_python_output_bytes(plan.plan())
    metrics = plan.metrics()
    children = plan.children()
    received_metric = metrics.get("pythonDataReceived")
    node_bytes = received_metric.get().value() if received_metric.isDefined() else 0
    return node_bytes + sum(
        get_python_output_bytes(children.apply(i)) for i in range(children.size())
    )


@WITH_AND_WITHOUT_BROADCAST
def test_python_workers_do_not_return_text(spark, max_broadcast):
    bodies = [str(i) * 100_000 for i in range(10)]
    rows = [(doc_id, f"menu\n{body}") for doc_id, body in enumerate(bodies)]
    result = drop_shared_lines(documents(spark, rows), 10, max_broadcast)
    assert sorted(row.text for row in result.collect()) == bodies
    assert get_python_output_bytes(result._jdf.queryExecution().executedPlan()) < 10_000


@WITH_AND_WITHOUT_BROADCAST
def test_preserves_line_order_in_large_document(spark, max_broadcast):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [(1, "\nmenu\n".join(unique_lines)), (2, "\x0b\x0cMenu")]
    result = drop_shared_lines(documents(spark, rows), 2, max_broadcast).filter(
        "text != ''"
    )
    actual = result.select("text", "n_lines", "n_dropped").collect()
    assert actual == [("\n".join(unique_lines), 199_999, 99_999)]
