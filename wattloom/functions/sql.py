"""Helpers for quoting and aliasing SQL expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a string literal, escaping `$` to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def constant_literal(value: list | dict, data_type: str) -> str:
    """Embed a small list or mapping as one constant, which the optimizer evaluates once."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an `IN` predicate over the given strings, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(expressions)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert `name="sql"` pairs to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{expr} AS {identifier(alias)}") for alias, expr in expressions.items()
    ]
