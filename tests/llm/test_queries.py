"""Tests for the queries and pipeline on the sample tables, and for each stage on edge-case rows."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, run_sql
from wattloom.llm import definitions, queries
from wattloom.llm.frames import stored


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.group_exact_duplicates, definitions.EXACT_DUPLICATES_SQL, id="exact"
        ),
        pytest.param(
            queries.group_near_duplicates, definitions.NEAR_DUPLICATES_SQL, id="near"
        ),
        pytest.param(
            queries.remove_shared_lines, definitions.SHARED_LINES_SQL, id="lines"
        ),
        pytest.param(
            queries.remove_repeated_spans, definitions.REPEATED_SPANS_SQL, id="spans"
        ),
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir).toArrow(), run_sql(sql, sample_dir))


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    scored_df = queries.classify_quality(spark, sample_dir).where("held_out")
    labelled_pdf = scored_df.join(
        queries.read_quality_labels(spark, sample_dir), "doc_id"
    ).toPandas()
    assert (labelled_pdf.predicted == labelled_pdf.label).groupby(
        labelled_pdf.label
    ).mean().min() >= 0.9


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    spark.sql("SELECT 0L AS doc_id, 1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = [f"{generate_text(n, 200)}\nHome | About" for n in range(12)]
    rows = with_edge_case_rows(
        [*texts, replace_random_words(generate_text(3, 200), 0, 1), "spam " * 50]
    )
    input_df = docs = documents(
        spark, [(*row, "few" if row[0] == 5 else None) for row in rows]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, stripped, deduped, mixed, pieces = stage_outputs

    assert {row.doc_id for row in filtered} == {*range(13), 20, None}
    assert len(stripped) == len(filtered) and not any(
        "Home" in row.text for row in stripped
    )
    assert {row.doc_id for row in deduped} == {*range(12), 20, None}
    assert sum(row.doc_id == 5 for row in mixed) == 3
    assert all(row.Kept == row.n_lines == "extra" for row in mixed)
    assert sum(piece.start == 0 for piece in pieces) == len(mixed)


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
