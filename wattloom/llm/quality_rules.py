"""Interpretable quality filtering: two fixed base rules, then a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from wattloom.llm.decision_list import DecisionList, learn_decision_list
from wattloom.llm.frames import nest_columns, sample_labelled_docs, unnest_columns
from wattloom.llm.text_statistics import COUNTS, compute_statistics, text_counts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _base_failure_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        is_repetitive, f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}"
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules to reject documents that have label 0 but pass the base rules.

    `labels` has columns `doc_id` and `label`. Statistics for at most `max_examples` labelled
    documents are computed on the executors and collected to the driver without the text. Duplicate
    rows count as one example. The decision list is empty unless both classes are present.
    """
    sample = sample_labelled_docs(docs, labels, max_examples).withColumn(
        "counts", text_counts("text")
    )
    stats = compute_statistics(col("counts"))
    examples = (
        sample.withColumns(
            stats | {"open": _base_failure_reason(col("counts")).isNull()}
        )
        .select(xxhash64("doc_id").alias("draw"), "label", "open", *stats)
        .distinct()
        .orderBy("draw", *stats)
        .limit(max_examples)
        .toArrow()
    )
    examples = examples.filter(examples["open"])
    columns = {name: examples[name].to_numpy() for name in stats}
    return learn_decision_list(columns, examples["label"].to_numpy() == 0)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text counts, `base_failed`, `kept` and `rejected_by` (the first matching rule).

    A text fails the base rules if it has fewer than `MIN_WORDS` words, as null and empty texts do,
    or if more than `MAX_REPEAT_PERCENT` percent of its words are in repeated windows. Rows are
    evaluated independently with no shuffle, so duplicates and null ids need no special handling.
    Input columns are preserved unless an output has the same name. Empty input gives empty output.
    """
    counts = col("counts")
    base_reason = _base_failure_reason(counts)
    rejected_by = coalesce(base_reason, rules.first_match(compute_statistics(counts)))
    return unnest_columns(
        nest_columns(docs, counts=text_counts("text")),
        **{name: counts[name] for name in COUNTS},
        base_failed=base_reason.isNotNull(),
        kept=rejected_by.isNull(),
        rejected_by=rejected_by,
    )
