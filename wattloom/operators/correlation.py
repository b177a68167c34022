"""Column correlations with pairwise deletion of missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from wattloom.functions.sql import array_of, constant_literal, to_aliased_columns
from wattloom.functions.values import present


def compute_pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Correlate each pair of columns within each group, using rows where both values are present.

    Returns the keys, `column_a`, `column_b`, `n_rows` and Pearson's `correlation`, which is null
    if either column is constant over those rows. Runs in a single pass and shuffles only
    partial aggregates.
    """
    pairs = [{"a": a, "b": b} for a, b in combinations(range(len(columns)), 2)]
    names_expr = constant_literal(list(columns), "array<string>")
    pearson_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    # Detect constant columns with min/max: rounding error can make a merged variance non-zero.
    correlation_expr = f"CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN {present(pearson_expr)} END"
    return (
        df.selectExpr(*keys, f"{array_of(map(present, columns))} AS cells")
        .selectExpr(
            "*", f"inline({constant_literal(pairs, 'array<struct<a: int, b: int>>')})"
        )
        .selectExpr(
            *keys,
            "a",
            "b",
            "CASE WHEN cells[b] IS NOT NULL THEN cells[a] END AS x",
            "CASE WHEN cells[a] IS NOT NULL THEN cells[b] END AS y",
        )
        .groupBy(*keys, "a", "b")
        .agg(*to_aliased_columns(n_rows="count(x)", r=correlation_expr))
        .selectExpr(
            *keys,
            f"{names_expr}[a] AS column_a",
            f"{names_expr}[b] AS column_b",
            "n_rows",
            "if(abs(r) > 1, signum(r), r) AS correlation",
        )
    )
