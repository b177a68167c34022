"""Aggregate raw readings to one row per day.

Each hourly reading is reduced to a sum and a bitmask of its hours at scan time. One shuffle then
selects the current versions and a second, after partial aggregation, pivots all measures into
columns. No joins are needed, regardless of the number of measures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.hours import hour_count, hour_mask, hour_sum
from wattloom.functions.sql import literal, to_aliased_columns
from wattloom.functions.values import start_of_day, present
from wattloom.operators.columns import columns_with_prefix, fill_zero, require_columns
from wattloom.operators.versions import current_readings
from wattloom.plans.features.measures import GRID_MEASURES, Measure, Reduction
from wattloom.schema import (
    GRID_DAY_KEY,
    HOURS,
    HOURS_PER_DAY,
    READING_KEY,
    READING_VERSION,
)


def with_daily_aggregates(df: DataFrame) -> DataFrame:
    """Add `n_hours`, `day_sum`, `day_mean` and `day_over_24` from each row's hour columns."""
    hour_columns = columns_with_prefix(df)
    return df.selectExpr(
        "*",
        f"{hour_count(hour_columns)} AS n_hours",
        f"{hour_sum(hour_columns)} AS day_sum",
    ).selectExpr(
        "*",
        "try_divide(day_sum, n_hours) AS day_mean",
        f"day_sum / {HOURS_PER_DAY} AS day_over_24",
    )


def _aggregate_expr(measure: Measure) -> str:
    dataset_filter = f"FILTER (WHERE dataset = {literal(measure.dataset)})"
    total = f"sum(hour_total) {dataset_filter}"
    return {
        Reduction.SUM: total,
        Reduction.OVER_24: f"{total} / {HOURS_PER_DAY}",
        Reduction.HOURLY_MEAN: f"try_divide({total}, bit_count(bit_or(hour_mask) {dataset_filter}))",
        Reduction.VALUE: f"sum(daily_value) {dataset_filter}",
    }[measure.reduction]


def align_measures(
    readings: DataFrame, measures: Sequence[Measure], keys: Sequence[str] = GRID_DAY_KEY
) -> DataFrame:
    """Pivot pre-aggregated readings to one row per key with a column per measure.

    Expects `hour_total` and `hour_mask` on hourly rows and `daily_value` on daily rows.
    """
    column_names = [*keys, *(measure.name for measure in measures)]
    if len(set(column_names)) < len(column_names):
        raise ValueError(f"column names must differ: {column_names}")
    pivoted = readings.groupBy(*keys).agg(
        *to_aliased_columns(**{m.name: _aggregate_expr(m) for m in measures})
    )
    return fill_zero(
        pivoted, [measure.name for measure in measures if measure.zero_fill]
    )


def daily_features(
    hourly: DataFrame,
    daily: DataFrame,
    measures: Sequence[Measure] = GRID_MEASURES,
    keys: Sequence[str] = GRID_DAY_KEY,
) -> DataFrame:
    """Compute measures from the current readings for each key with data for at least one."""
    required_columns = [*READING_KEY, *READING_VERSION]
    require_columns(hourly, [*required_columns, *HOURS], "the hourly readings")
    require_columns(daily, [*required_columns, "daily_value"], "the daily readings")
    current_hourly = current_readings(
        hourly,
        [measure.dataset for measure in measures if measure.is_hourly],
        hour_total=hour_sum(),
        hour_mask=hour_mask(),
    )
    current_daily = current_readings(
        daily,
        [measure.dataset for measure in measures if not measure.is_hourly],
        daily_value=present("daily_value"),
    )
    readings = current_hourly.unionByName(current_daily, allowMissingColumns=True)
    return align_measures(readings, measures, keys)


def on_time(readings: DataFrame, grace_days: int = 1) -> DataFrame:
    """Filter to readings fetched within `grace_days` days after the end of their market date."""
    return readings.filter(
        f"fetched_at < {start_of_day(f'date_add(market_date, {grace_days + 1})')}"
    )
