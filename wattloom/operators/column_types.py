"""Inferring column types from all of a table's values, not from a sample."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import decimal_value, parse_iso_date

_MAX_INTEGER = 9e18


def count_value_types(records_df: DataFrame, table_col: str) -> DataFrame:
    """Count values by type for each column of multiple tables, in a single pass.

    `records_df` must contain the column named by `table_col`, `line`, and `fields`, a string map
    that is null for malformed lines. Each malformed line is returned as `bad_line`, with its
    occurrence count in `n_unreadable`.
    """
    cells_df = records_df.selectExpr(
        table_col,
        "if(fields IS NULL, line, NULL) AS bad_line",
        "posexplode_outer(fields) AS (position, name, text)",
    ).selectExpr("*", f"{decimal_value('text')} AS number")
    has_float_notation = " OR ".join(f"contains(text, '{char}')" for char in ".eE")
    return cells_df.groupBy(table_col, "name", "bad_line").agg(
        *to_aliased_columns(
            n_opened="count_if(bad_line IS NULL AND coalesce(position, 0) = 0)",
            n_unreadable="count(bad_line)",
            n_filled="count_if(text != '')",
            n_days=f"count(CASE WHEN number IS NULL THEN {parse_iso_date('text')} END)",
            n_numbers="count(number)",
            n_whole=f"count_if(abs(number) < {_MAX_INTEGER} AND NOT ({has_float_notation}))",
            total="sum(number)",
        )
    )


def profile_columns(type_counts_df: DataFrame, table_col: str) -> DataFrame:
    """Profile each column using the output of `count_value_types`.

    A column is 'empty' if it has no values, 'date' or 'number' if all values have that type, and
    otherwise 'text'; '' counts as missing. `stored_type` is the inferred Spark type: columns written
    entirely as integers stay integers, so long ids do not lose precision. `is_mixed` flags text
    columns with some numeric values. A table without columns has one row with a null `column_name`.
    """
    sum_exprs = {
        name: f"sum({name})"
        for name in type_counts_df.drop(table_col, "name", "bad_line").columns
    }
    totals_df = type_counts_df.groupBy(table_col, "name").agg(
        *to_aliased_columns(**sum_exprs)
    )
    column_type = """CASE n_filled
        WHEN 0 THEN 'empty' WHEN n_days THEN 'date' WHEN n_numbers THEN 'number' ELSE 'text'
    END"""
    stored_type = """CASE n_filled
        WHEN 0 THEN 'string' WHEN n_days THEN 'date' WHEN n_whole THEN 'bigint'
        WHEN n_numbers THEN 'double' ELSE 'string'
    END"""
    return totals_df.selectExpr(
        f"{table_col} AS table_name",
        "name AS column_name",
        f"{column_type} AS column_type",
        f"sum(n_opened) OVER (PARTITION BY {table_col}) AS n_rows",
        f"sum(n_unreadable) OVER (PARTITION BY {table_col}) AS n_quarantined",
        "n_filled",
        "CASE WHEN n_numbers = n_filled THEN total END AS total",
        f"{stored_type} AS stored_type",
        "n_numbers > 0 AND n_numbers < n_filled AS is_mixed",
    )
