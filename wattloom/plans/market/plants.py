"""Monthly metrics per plant.

Hourly values are aligned and summed within each plant and day to avoid shuffling one row per hour.
"""

from pyspark.sql import DataFrame, GroupedData

from wattloom import datasets
from wattloom.functions.hours import hour_count, hour_sum, hour_values
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import start_of_month, present
from wattloom.operators.align import explode_hours, pivot_datasets
from wattloom.operators.versions import current_readings

_PLANT_KEY = ("grid_id", "entity_code")
_MONTH_START_EXPR = f"{start_of_month('market_date')} AS month_start"


def _group_matched_hours(
    hourly: DataFrame, condition: str, **columns: str
) -> GroupedData:
    """Pivot datasets to columns, filter hours by `condition` and group by plant and month."""
    pivoted = pivot_datasets(hourly, hour_values(), columns).selectExpr(
        *_PLANT_KEY, _MONTH_START_EXPR, *columns
    )
    return (
        explode_hours(pivoted, *columns)
        .filter(condition)
        .groupBy(*_PLANT_KEY, "month_start")
    )


def compute_capacity_factors(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute plant capacity factors from the latest positive rated power, regardless of its age.

    The as-of join uses a window per plant, so partition size is bounded by the number of days.
    """
    generation = current_readings(
        hourly, [datasets.PLANT_GENERATION], n_hours=hour_count(), energy=hour_sum()
    )
    ratings = current_readings(
        daily, [datasets.RATED_POWER], stated=present("daily_value")
    )
    # Rating rows have a null `n_hours`, so they sort before the same day's generation row.
    effective_rating_expr = f"""last(stated) IGNORE NULLS OVER (
        PARTITION BY {", ".join(_PLANT_KEY)} ORDER BY market_date, n_hours NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    return (
        generation.unionByName(ratings.filter("stated > 0"), allowMissingColumns=True)
        .selectExpr(
            *_PLANT_KEY,
            _MONTH_START_EXPR,
            "n_hours",
            "energy",
            f"{effective_rating_expr} AS rating",
        )
        .filter("n_hours IS NOT NULL")
        .groupBy(*_PLANT_KEY, "month_start")
        .agg(
            *to_aliased_columns(
                n_unrated_days="count_if(rating IS NULL)",
                n_hours="sum(if(rating IS NULL, 0, n_hours))",
                energy="sum(if(rating IS NULL, 0, energy))",
                potential="sum(coalesce(rating * n_hours, 0))",
            )
        )
        .selectExpr("*", "try_divide(energy, potential) AS capacity_factor")
    )


def compute_thermal_intensities(hourly: DataFrame) -> DataFrame:
    """Compute fuel and emissions per MWh, each over the operating hours where it was reported."""

    def per_mwh_expr(column: str) -> str:
        return f"1000 * sum({column}) / sum(output) FILTER (WHERE {column} IS NOT NULL)"

    return _group_matched_hours(
        hourly,
        "output > 0 AND (fuel IS NOT NULL OR emissions IS NOT NULL)",
        output=datasets.PLANT_GENERATION,
        fuel=datasets.FUEL,
        emissions=datasets.EMISSIONS,
    ).agg(
        *to_aliased_columns(
            n_fuel_hours="count(fuel)",
            n_emission_hours="count(emissions)",
            mbtu_per_mwh=per_mwh_expr("fuel"),
            tonnes_per_mwh=per_mwh_expr("emissions"),
        )
    )


def compute_dispatch_deviations(hourly: DataFrame) -> DataFrame:
    """Sum each plant's deviations above and below ideal dispatch, without netting across hours."""
    return _group_matched_hours(
        hourly,
        "output IS NOT NULL AND ideal IS NOT NULL",
        output=datasets.PLANT_GENERATION,
        ideal=datasets.PLANT_IDEAL_GENERATION,
    ).agg(
        *to_aliased_columns(
            n_hours="count(*)",
            n_hours_above="count_if(output > ideal)",
            energy_above="sum(greatest(output - ideal, 0D))",
            energy_below="sum(greatest(ideal - output, 0D))",
            ideal_energy="sum(ideal)",
        )
    )
