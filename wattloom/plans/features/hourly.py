"""Transformations of the current readings at hourly granularity."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wattloom.functions.hours import hour_start, hour_values
from wattloom.functions.sql import array_of, literal, to_aliased_columns
from wattloom.operators.align import explode_hours
from wattloom.operators.columns import fill_zero
from wattloom.operators.versions import current_readings
from wattloom.plans.features.measures import HOUR_MEASURES, Measure
from wattloom.schema import GRID_DAY_KEY, HOURS, SERIES_KEY


def compute_hourly_totals(readings: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Sum each hour across a grid's entities. The total is null if no entity has a value."""
    sum_exprs = {hour: f"sum(hours[{index}])" for index, hour in enumerate(HOURS)}
    return (
        current_readings(readings, datasets, hours=hour_values())
        .groupBy("grid_id", "dataset", "market_date")
        .agg(*to_aliased_columns(n_entities="count(*)", **sum_exprs))
    )


def unpivot_hours(readings: DataFrame) -> DataFrame:
    """Unpivot current readings to one row per non-null hour, with the hour's start timestamp."""
    return (
        current_readings(readings, hours=hour_values())
        .selectExpr(
            *SERIES_KEY, "market_date", "posexplode(hours) AS (offset, hour_value)"
        )
        .filter("hour_value IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            f"{hour_start('market_date', 'offset + 1')} AS hour_start",
            "hour_value",
        )
    )


def build_hourly_features(
    readings: DataFrame, measures: Sequence[Measure] = HOUR_MEASURES
) -> DataFrame:
    """Pivot hourly totals to a column per measure, with 24 rows per grid and day that has data.

    Rows are shuffled at daily granularity and only exploded into hours at the end.
    """
    pivot_exprs = {
        measure.name: f"max(hours) FILTER (WHERE dataset = {literal(measure.dataset)})"
        for measure in measures
    }
    pivoted = (
        compute_hourly_totals(readings, [measure.dataset for measure in measures])
        .selectExpr(*GRID_DAY_KEY, "dataset", f"{array_of(HOURS)} AS hours")
        .groupBy(*GRID_DAY_KEY)
        .agg(*to_aliased_columns(**pivot_exprs))
    )
    return fill_zero(
        explode_hours(pivoted, *pivot_exprs), [m.name for m in measures if m.zero_fill]
    )
