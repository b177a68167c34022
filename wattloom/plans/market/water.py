"""Hydrology indicators: reservoir levels vs. capacity and river flows vs. historical means."""

from pyspark.sql import DataFrame

from wattloom import datasets
from wattloom.functions.sql import array_of, to_aliased_columns
from wattloom.functions.values import start_of_month, present
from wattloom.operators.align import pivot_datasets
from wattloom.schema import ENTITY_DAY_KEY

# Indicator -> (observed dataset, baseline dataset).
INDICATORS = {
    "reservoir_fill": (datasets.RESERVOIR_ENERGY, datasets.RESERVOIR_CAPACITY),
    "inflow": (datasets.RIVER_INFLOW, datasets.RIVER_HISTORICAL_MEAN_INFLOW),
    "flow": (datasets.RIVER_FLOW, datasets.RIVER_HISTORICAL_MEAN_FLOW),
}


def compute_hydrology_indicators(daily: DataFrame) -> DataFrame:
    """Compute monthly observed-to-baseline ratios over the days with a positive baseline."""
    pivot_columns = {
        dataset: dataset for pair in INDICATORS.values() for dataset in pair
    }
    indicators_expr = array_of(
        f"struct('{name}' AS indicator, {observed} AS observed, {baseline} AS base)"
        for name, (observed, baseline) in INDICATORS.items()
    )
    return (
        pivot_datasets(daily, present("daily_value"), pivot_columns)
        .selectExpr(*ENTITY_DAY_KEY, f"inline({indicators_expr})")
        .filter("observed IS NOT NULL AND base > 0")
        .groupBy(
            "grid_id",
            "entity_code",
            "indicator",
            *to_aliased_columns(month_start=start_of_month("market_date")),
        )
        .agg(
            *to_aliased_columns(
                n_days="count(*)",
                level_ratio="sum(observed) / sum(base)",
                min_ratio="min(observed / base)",
                last_ratio="max_by(observed / base, market_date)",
            )
        )
    )
