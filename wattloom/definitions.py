"""Reference SQL definitions of the queries, which the tests run on DuckDB.

Each definition is stored next to its query's code as `<query>.sql` and favors clarity over speed.
A `$name` placeholder expands to a template variable defined below or to the SQL in `name.sql`.
Shared subqueries are in `plans/subqueries`.
"""

import re
from pathlib import Path

from wattloom.functions.values import DECIMAL_PATTERN
from wattloom.schema import HOURS, MEASURES, PREDICTION, PRICE, WIRE_NAMES


def _valid_json_or_null(json_expr: str) -> str:
    """Build SQL that returns the input if it is standard JSON, otherwise 'null'.

    The regex check is needed because DuckDB accepts trailing commas and NaN.
    """
    without_strings = rf"""regexp_replace({json_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, ',\s*[]}}]|nan|inf', 'i')"
    return f"CASE WHEN json_valid({json_expr}) AND NOT {is_nonstandard} THEN {json_expr} ELSE 'null' END"


_TEMPLATE_VARS = {
    "well_formed_body": _valid_json_or_null("body"),
    "well_formed_line": _valid_json_or_null("line_text"),
    "decimal_text": f"'{DECIMAL_PATTERN}'",
    "iso_day": r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'",
    "measure_names": str(list(MEASURES)),
    "wire_names": str(list(WIRE_NAMES.values())),
    "price": PRICE,
    "prediction": PREDICTION,
    "hour_columns": ", ".join(
        f"hours[{i}] AS {name}" for i, name in enumerate(HOURS, start=1)
    ),
    "r2": """CASE WHEN count(*) < 2 THEN NULL
        WHEN count(DISTINCT actual) = 1 THEN (max(abs(miss)) = 0)::DOUBLE
        ELSE 1 - sum(miss * miss) / regr_sxx(actual, actual) END""",
}
_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expand_sql(path: Path) -> str:
    """Read a SQL file and recursively expand its `$name` placeholders."""

    def resolve_placeholder(match: re.Match) -> str:
        return _TEMPLATE_VARS.get(match[1]) or f"({expand_sql(_SQL_FILES[match[1]])})"

    return re.sub(r"\$(\w+)", resolve_placeholder, path.read_text(encoding="utf-8"))


def sql_definitions() -> dict[str, str]:
    """Return the expanded SQL for each query that has a definition, keyed by query name."""
    return {
        name: expand_sql(path)
        for name, path in _SQL_FILES.items()
        if path.parent.name != "subqueries"
    }
