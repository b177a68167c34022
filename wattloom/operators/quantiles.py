"""Exact per-group quantiles, for small groups and for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattloom.functions.sql import array_of, identifier, to_aliased_columns
from wattloom.operators.running import with_running_total
from wattloom.session import materialize_as_parquet


def nearest_rank(percent: int, count: str) -> str:
    """Return SQL for the 1-based rank ceil(percent * count / 100), using integer arithmetic."""
    return f"(({percent} * {count} + 99) div 100)"


def compute_small_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    values: str,
    percents: Sequence[int],
    keep_rows: bool = False,
) -> DataFrame:
    """Compute `exact_quantiles` in a single pass, for groups known to fit in a task's memory.

    With `keep_rows`, each input row is returned with its group's statistics, which avoids a join
    and its shuffle. `values` must then be a column name.
    """
    ranks = (f"int({nearest_rank(percent, 'n_values')})" for percent in percents)
    quantiles = array_of(f"element_at(ascending, {rank})" for rank in ranks)
    non_key_cols = ", ".join(
        identifier(name) for name in rows.columns if name not in keys
    )
    collect_expr = (
        f"collect_list(struct({non_key_cols}))"
        if keep_rows
        else f"collect_list({values})"
    )
    arrays = f"{collect_expr}.{values}" if keep_rows else collect_expr
    groups = (
        rows.groupBy(*keys)
        .agg(
            *to_aliased_columns(
                gathered=collect_expr,
                ascending=f"sort_array(array_compact(flatten({arrays})))",
            )
        )
        .selectExpr("*", "bigint(size(ascending)) AS n_values")
        .filter("n_values > 0")
        .selectExpr(*keys, "n_values", f"{quantiles} AS quantiles", "gathered")
    )
    return (groups.selectExpr("*", "inline(gathered)") if keep_rows else groups).drop(
        "gathered"
    )


def _log_bin_expr(value: str, bin_width: float) -> str:
    """Return SQL for a monotonic logarithmic bin. The offset 750 exceeds -ln of any positive double."""
    magnitude = f"rint((ln(abs({value})) + 750) / {bin_width}D)"
    return f"if({value} = 0, 0D, signum({value}) * {magnitude})"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    values: str,
    percents: Sequence[int],
    bin_width: float,
    fixed_keys: bool = False,
) -> DataFrame:
    """Return each group's `n_values` and `quantiles`, using the nearest-rank method.

    `values` is an array of doubles (nulls are ignored) and `percents` must be ascending. The first
    pass builds a logarithmic histogram and finds the bins containing the target ranks. The second
    sorts only the distinct values of those bins, each bin in its own task. `bin_width` is relative
    to the value; use a smaller width for larger groups. `fixed_keys` broadcasts the target bins, so
    set it only for a small, fixed set of keys.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    ranks = array_of(
        f"{nearest_rank(percent, 'n_values')} - n_below" for percent in percents
    )
    bin_expr = _log_bin_expr("value", bin_width)
    target_bins = (
        rows.selectExpr(*keys, f"explode({values}) AS value")
        .filter("value IS NOT NULL")
        .groupBy(*keys, *to_aliased_columns(bin=bin_expr))
        .agg(*to_aliased_columns(count="count(*)", low="min(value)", high="max(value)"))
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY bin) - count AS n_below",
            f"sum(count) OVER ({partition_clause}) AS n_values",
        )
        .selectExpr("*", f"filter({ranks}, rank -> rank BETWEEN 1 AND count) AS ranks")
        .filter("size(ranks) > 0")
        .groupBy(*keys, "n_values")
        .agg(
            *to_aliased_columns(
                ranks_by_bin="map_from_entries(collect_list(struct(bin, ranks)))",
                low="min(low)",
                high="max(high)",
            )
        )
    )
    candidates = (
        rows.join(
            (
                broadcast(target_bins)
                if fixed_keys
                else materialize_as_parquet(target_bins)
            ),
            list(keys),
        )
        .selectExpr(*target_bins.columns, f"explode({values}) AS value")
        .filter("value BETWEEN low AND high")
        .selectExpr("*", f"{bin_expr} AS bin")
        .selectExpr("*", "posexplode(ranks_by_bin[bin]) AS (at, rank)")
        .groupBy(*keys, "n_values", "bin", "at", "rank", "value")
        .count()
    )
    return (
        with_running_total(
            candidates, [*keys, "bin", "at"], ["value"], "count", "n_through"
        )
        .filter("rank > n_through - count AND rank <= n_through")
        .groupBy(*keys, "n_values")
        .agg(*to_aliased_columns(quantiles="sort_array(collect_list(value))"))
    )
