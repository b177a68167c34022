"""Tests for queries that have a reference SQL definition."""

import pytest
from pyspark.sql import DataFrameWriter
from wattloom.definitions import sql_definitions
from wattloom.queries import discover_queries

DEFINITIONS = sql_definitions()
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize(
    "name, tables",
    [
        ("outer_join_two_series", ["hourly_readings"]),
        ("compare_runs_on_shared_days", ["prediction_log", "feature_archive"]),
    ],
)
def test_self_joins_scan_each_input_once(spark, tiny_dir, monkeypatch, name, tables):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    result = discover_queries()[name](spark, tiny_dir)
    (materialized_df,) = written_dfs
    assert materialized_df._jdf.queryExecution().sparkPlan().toString().count(
        "FileScan"
    ) == len(tables)
    assert not [
        file for file in result.inputFiles() for table in tables if table in file
    ]
