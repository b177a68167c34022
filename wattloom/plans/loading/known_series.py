"""Parse and validate landed series with a known schema, reporting why lines are invalid."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattloom.functions.documents import json_integer, json_text, parse_json_document
from wattloom.functions.sql import array_of
from wattloom.functions.values import decimal_value, parse_iso_date
from wattloom.operators.columns import with_column_evaluated_once
from wattloom.schema import HOUR_FIELDS, HOURS
from wattloom.sources.landing import DATASET_FILE_NAME_EXPR, is_non_blank


@dataclass(frozen=True)
class LineLayout:
    """A line's JSON fields other than `grid_id` and `Date`; `values` maps columns to fields."""

    grain: str
    code_field: str
    values: dict[str, str]

    def line_type(self) -> str:
        """Return the line's DDL schema. Keys are variants so their JSON type can be validated."""
        value_fields = ", ".join(f"{field}: string" for field in self.values.values())
        return f"struct<grid_id: variant, {self.code_field}: variant, Date: string, {value_fields}>"


HOURLY_LAYOUT = LineLayout(
    "hourly",
    "Values_code",
    {hour: f"Values_{field}" for hour, field in zip(HOURS, HOUR_FIELDS)},
)
DAILY_LAYOUT = LineLayout("daily", "Code", {"daily_value": "Value"})


def parse_lines(
    landed_lines: DataFrame, catalog: DataFrame, layout: LineLayout
) -> DataFrame:
    """Parse non-blank lines from the files of catalog datasets that match the layout's grain.

    Adds the reading's key, its `values` as an array and an `outcome`: 'malformed' if the line is
    not a JSON object, 'bad_key' if its grid, code or date is missing or invalid, otherwise 'ok'.
    """
    files = (
        catalog.filter(f"grain = '{layout.grain}'")
        .selectExpr("dataset", f"{DATASET_FILE_NAME_EXPR} AS file_path")
        .distinct()
    )
    lines = landed_lines.filter(is_non_blank("line_text")).join(files, "file_path")
    parsed = with_column_evaluated_once(
        lines, "line", parse_json_document("line_text", layout.line_type())
    )
    raw_values_expr = array_of(f"line.{field}" for field in layout.values.values())
    outcome_expr = """CASE
        WHEN is_malformed THEN 'malformed'
        WHEN grid_id IS NULL OR entity_code IS NULL OR market_date IS NULL THEN 'bad_key'
        ELSE 'ok'
    END AS outcome"""
    return parsed.selectExpr(
        *lines.columns,
        "line IS NULL AS is_malformed",
        f"{json_integer('line.grid_id')} AS grid_id",
        f"{json_text(f'line.{layout.code_field}')} AS entity_code",
        f"{parse_iso_date('line.Date')} AS market_date",
        f"transform({raw_values_expr}, text -> {decimal_value('text')}) AS values",
    ).selectExpr("* EXCEPT (is_malformed)", outcome_expr)


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and the `reason`."""
    return parsed.filter("outcome != 'ok'").selectExpr(
        "line_id", "file_path", "line_text", "outcome AS reason"
    )
