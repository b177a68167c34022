"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds the sample tables."""

import os
from pathlib import Path

import pytest

from tests.rough_data import write_edge_case_copy
from tests.support import add_parquet_file, to_sorted_tuples
from wattloom.session import build_session
from wattloom.sources.inputs import read_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
        },
    )


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture
def on_rows(spark, tmp_path_factory):
    """Write the given rows as Parquet tables, run a query on them, and return sorted tuples."""

    def run_query(query, **tables: list[dict]) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp("rows")
        for table_name, rows in tables.items():
            add_parquet_file(data_dir, table_name, rows)
        return to_sorted_tuples(query(spark, str(data_dir)))

    return run_query


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_copy(Path(sample_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def archive(spark, rough_dir):
    return read_table(spark, rough_dir, "feature_archive")
