"""Helpers for building test data and comparing results."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schema import FEATURES, HOURS, TABLE_SCHEMAS, WIRE_NAMES
from wattloom.sources.inputs import create_local_dataframe

NAN = float("nan")
DAY = date(2024, 1, 1)
MORNING = datetime(2024, 1, 2, 6)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[table_name])


def add_parquet_file(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> None:
    """Append one Parquet file to a table in `data_dir`."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        )
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def hourly(reading_id: int, dataset: str, values: list, **overrides) -> dict:
    """Build an hourly reading with its first hour columns set to `values`."""
    return _make_reading(reading_id, dataset) | dict(zip(HOURS, values)) | overrides


def daily(reading_id: int, dataset: str, value: float | None, **overrides) -> dict:
    """Build a daily reading."""
    return _make_reading(reading_id, dataset) | {"daily_value": value} | overrides


def assign_reading_ids(*readings: dict) -> list[dict]:
    """Assign increasing IDs so later readings supersede earlier ones with the same key."""
    return [
        reading | {"reading_id": reading_id}
        for reading_id, reading in enumerate(readings, start=1)
    ]


def _make_reading(reading_id: int, dataset: str) -> dict:
    return {
        "reading_id": reading_id,
        "grid_id": 1,
        "dataset": dataset,
        "entity_code": "Sistema",
        "market_date": DAY,
        "fetched_at": MORNING,
    }


def make_response(response_id: int, body: str | dict | None, **overrides) -> dict:
    """Build a recorded API response, by default for the grid's hourly generation."""
    return {
        "response_id": response_id,
        "grid_id": 1,
        "endpoint": "hourly",
        "metric_id": "Gene",
        "entity_kind": "Sistema",
        "start_date": DAY,
        "end_date": date(2024, 1, 30),
        "fetched_at": MORNING,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def make_hourly_body(*values: dict, day: str = "2024-01-01") -> dict:
    """Build a single-item hourly response body with one record per entry in `values`."""
    return {
        "Items": [
            {"Date": day, "HourlyEntities": [{"Values": entry} for entry in values]}
        ]
    }


def make_scoring_record(value: float = 1.0, **overrides) -> dict:
    """Build a valid scoring record with every feature set to `value`."""
    return (
        {"Date": "2024-01-01"}
        | {WIRE_NAMES[name]: value for name in FEATURES}
        | overrides
    )


def make_scoring_request(request_id: int, body: str | list | None) -> dict:
    """Build a scoring request."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "request_id": request_id,
        "grid_id": 1,
        "received_at": MORNING,
        "body": body_text,
    }


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL on DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""

    def get_column_types(arrow_table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in arrow_table.schema
        ]

    def sort_rows(arrow_table: pa.Table) -> list[dict]:
        scalar_fields = [
            field for field in arrow_table.schema if not pa.types.is_nested(field.type)
        ]
        sort_fields = sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
        return arrow_table.sort_by(
            [(field.name, "ascending") for field in sort_fields]
        ).to_pylist()

    assert get_column_types(actual) == get_column_types(expected), set(
        get_column_types(actual)
    ) ^ set(get_column_types(expected))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (row[name], v)
            for name, v in expected_row.items()
            if not _values_match(row[name], v)
        }
        assert not mismatches, f"{mismatches} in {row}"
