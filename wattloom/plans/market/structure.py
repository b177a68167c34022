"""Market structure: each grid's generation by technology and by owner.

Readings are aggregated to one row per plant and month before joining the entity table. That table
grows with the number of grids, so Spark decides from its measured size whether to broadcast it.
"""

from pyspark.sql import DataFrame

from wattloom import datasets
from wattloom.functions.hours import hour_sum
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import start_of_month
from wattloom.operators.versions import current_readings

_GRID_MONTH_KEY = ("grid_id", "month_start")


def _sum_monthly_plant_generation(
    hourly: DataFrame, entities: DataFrame, attribute_col: str
) -> DataFrame:
    return (
        current_readings(hourly, [datasets.PLANT_GENERATION], energy=hour_sum())
        .groupBy(
            "grid_id",
            "entity_code",
            *to_aliased_columns(month_start=start_of_month("market_date")),
        )
        .agg(*to_aliased_columns(energy="sum(energy)"))
        .join(entities.select("entity_code", attribute_col), "entity_code", "left")
    )


def compute_generation_mix(hourly: DataFrame, entities: DataFrame) -> DataFrame:
    """Break down each grid's monthly generation by technology, using 'unknown' if it is missing."""
    technology_expr = "coalesce(nullif(lower(trim(technology)), ''), 'unknown')"
    total_energy_expr = f"sum(energy) OVER (PARTITION BY {', '.join(_GRID_MONTH_KEY)})"
    return (
        _sum_monthly_plant_generation(hourly, entities, "technology")
        .groupBy(*_GRID_MONTH_KEY, *to_aliased_columns(technology=technology_expr))
        .agg(*to_aliased_columns(n_plants="count(*)", energy="sum(energy)"))
        .selectExpr("*", f"try_divide(energy, {total_energy_expr}) AS energy_share")
    )


def compute_market_concentration(hourly: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of each grid's monthly generation among owners.

    A plant with no listed owner is treated as its own owner. Only owners with positive total
    generation are included.
    """
    return (
        _sum_monthly_plant_generation(hourly, entities, "owner_code")
        .groupBy(
            *_GRID_MONTH_KEY,
            *to_aliased_columns(owner="coalesce(owner_code, entity_code)"),
        )
        .agg(*to_aliased_columns(owned="sum(energy)"))
        .filter("owned > 0")
        .groupBy(*_GRID_MONTH_KEY)
        .agg(
            *to_aliased_columns(
                n_owners="count(*)",
                energy="sum(owned)",
                hhi="sum(owned * owned) / (sum(owned) * sum(owned))",
                top_owner="min_by(owner, struct(-owned, owner))",
                top_share="max(owned) / sum(owned)",
            )
        )
    )
