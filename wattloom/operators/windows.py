"""Block-partitioned calendar windows and interval merging for long time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns

BLOCK_DAYS = 512


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    **window_specs: tuple[str, int, int],
) -> DataFrame:
    """Add aggregates over trailing windows of calendar days.

    Each spec is `(aggregate, start, end)`, with bounds in days before the row's date;
    `("avg(x)", 7, 1)` is the mean of the preceding week. Missing days do not extend a window.

    Each series is partitioned into blocks, and the last days of each block are replicated into the
    next, so no task has to sort a key's full history.
    """
    lookback_days = max(start for _, start, _ in window_specs.values())
    block_days = max(BLOCK_DAYS, 4 * lookback_days)
    primary_block = f"floor(_day_no / {block_days})"
    blocks = (
        f"sequence({primary_block}, floor((_day_no + {lookback_days}) / {block_days}))"
    )
    window = f"PARTITION BY {', '.join(keys)}, _block ORDER BY _day_no"
    aggregate_exprs = (
        f"{aggregate} OVER ({window} RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING) AS {name}"
        for name, (aggregate, start, end) in window_specs.items()
    )
    return (
        df.selectExpr("*", f"unix_date({date_col}) AS _day_no")
        .selectExpr("*", f"explode({blocks}) AS _block")
        .selectExpr("*", *aggregate_exprs)
        .filter(f"_block = {primary_block}")
        .drop("_day_no", "_block")
    )


def merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Merge each key's consecutive intervals where `ended_at` equals the next `started_at`.

    Intervals must not overlap. `aggregates` defines how the remaining columns are combined.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY started_at)"
    return (
        intervals.selectExpr(
            "*", f"NOT (lag(ended_at) {window} <=> started_at) AS _opens"
        )
        .selectExpr("*", f"count_if(_opens) {window} AS _spell")
        .groupBy(*keys, "_spell")
        .agg(
            *to_aliased_columns(
                started_at="min(started_at)", ended_at="max(ended_at)", **aggregates
            )
        )
        .drop("_spell")
    )
