"""Selecting, validating and filling columns by name."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from wattloom.functions.sql import identifier
from wattloom.functions.values import present

HOUR_PREFIX = "Values_Hour"


def columns_with_prefix(df: DataFrame, prefix: str = HOUR_PREFIX) -> list[str]:
    """Return the sorted column names that start with `prefix`, ignoring case."""
    matching_cols = (
        name for name in df.columns if name.lower().startswith(prefix.lower())
    )
    return sorted(matching_cols, key=str.lower)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    available_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in columns if name.lower() not in available_cols]
    if missing_cols:
        raise ValueError(f"missing columns in {description}: {', '.join(missing_cols)}")


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given columns, skipping any that do not exist."""
    existing_cols = [name for name in columns if name in df.columns]
    return (
        df.fillna(0, subset=list(map(identifier, existing_cols)))
        if existing_cols
        else df
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, for formats that do not support NaN."""

    def build_select_expr(name: str) -> str:
        column = identifier(name)
        is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
        return f"{present(column)} AS {column}" if is_float else column

    return df.selectExpr(*map(build_select_expr, df.columns))


def filter_within_bounds(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep rows where each given column is null or within its min/max range in `reference_df`.

    Runs one small job to collect the bounds, then applies literal filters that allow file skipping.
    """
    bounds = reference_df.selectExpr(
        *(f"struct(min({name}), max({name}))" for name in columns)
    ).first()
    for name, (low, high) in zip(columns, bounds):
        df = df.filter(df[name].isNull() | df[name].between(low, high))
    return df


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters or reuse.

    Catalyst inlines a projected expression into every filter on it, which would parse a large
    document several times. Wrapping the expression in a generator prevents this.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
