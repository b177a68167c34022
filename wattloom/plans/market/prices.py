"""Spot price analytics: merit order, energy valuation, scarcity and price distribution."""

from pyspark.sql import DataFrame

from wattloom import datasets
from wattloom.functions.hours import hour_start, hour_values
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import start_of_month, present
from wattloom.operators.align import explode_hours, pivot_datasets
from wattloom.operators.quantiles import nearest_rank
from wattloom.operators.running import (
    MAX_GROUP_ROWS,
    has_large_group,
    with_running_total,
)
from wattloom.operators.versions import current_readings
from wattloom.operators.windows import merge_adjacent_intervals
from wattloom.schema import GRID_DAY_KEY, SERIES_KEY, GRID_ENTITY_CODE

_IS_GRID_ENTITY = f"entity_code = '{GRID_ENTITY_CODE}'"
_MONTH_START_EXPR = f"{start_of_month('market_date')} AS month_start"


def _get_grid_series(
    readings: DataFrame, dataset: str, **value_exprs: str
) -> DataFrame:
    """Select `value_exprs` from the latest grid-level reading for each grid and day."""
    latest = current_readings(
        readings.filter(_IS_GRID_ENTITY), [dataset], **value_exprs
    )
    return latest.select(*GRID_DAY_KEY, *value_exprs)


def merit_order(hourly: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Rank each hour's available plants by offer price and find the marginal plant.

    If a grid has more than `max_group_rows` offers in a day, running totals are computed in chunks.
    """
    grid_hour_key = [*GRID_DAY_KEY, "hour_no"]
    bids = pivot_datasets(
        hourly,
        hour_values(),
        {"offer": datasets.OFFER_PRICE, "power": datasets.AVAILABILITY},
    )
    offers = hourly.filter(hourly.dataset == datasets.OFFER_PRICE)
    supply_curve = with_running_total(
        explode_hours(bids, "offer", "power").filter("offer IS NOT NULL AND power > 0"),
        keys=grid_hour_key,
        order=["offer", "entity_code"],
        value="power",
        name="stacked",
        split_groups=has_large_group(offers, GRID_DAY_KEY, max_group_rows),
    )
    demand = explode_hours(
        _get_grid_series(hourly, datasets.DEMAND, demand=hour_values()), "demand"
    )
    return (
        supply_curve.hint("merge")
        .join(demand.filter("demand > 0"), grid_hour_key, "right")
        .groupBy(*grid_hour_key)
        .agg(
            *to_aliased_columns(
                demand="max(demand)",
                n_bidders="count(power)",
                offered_power="coalesce(max(stacked), 0)",
                marginal="min(struct(offer, entity_code)) FILTER (WHERE stacked >= demand)",
            )
        )
        .selectExpr(
            "* EXCEPT (marginal)",
            "marginal.entity_code AS marginal_code",
            "marginal.offer AS marginal_offer",
        )
    )


def compute_spot_values(hourly: DataFrame) -> DataFrame:
    """Value each plant's output and each company's demand at the hourly spot price, by month."""
    energy_datasets = [datasets.PLANT_GENERATION, datasets.COMPANY_DEMAND]
    prices = _get_grid_series(hourly, datasets.SPOT_PRICE, price=hour_values())
    energy_with_prices = (
        current_readings(hourly, energy_datasets, energy=hour_values())
        .join(prices, list(GRID_DAY_KEY), "left")
        .selectExpr(*SERIES_KEY, _MONTH_START_EXPR, "energy", "price")
    )
    return (
        explode_hours(energy_with_prices, "energy", "price")
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            *to_aliased_columns(
                priced_energy="coalesce(sum(energy) FILTER (WHERE price IS NOT NULL), 0)",
                unpriced_energy="coalesce(sum(energy) FILTER (WHERE price IS NULL), 0)",
                spot_value="coalesce(sum(energy * price), 0)",
            )
        )
        .selectExpr("*", "try_divide(spot_value, priced_energy) AS weighted_price")
    )


def find_scarcity_episodes(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Find intervals of consecutive hours in which the spot price exceeded the scarcity price.

    Hours are merged within each month first, so the per-grid sort only sees merged intervals.
    """
    prices = _get_grid_series(hourly, datasets.SPOT_PRICE, price=hour_values())
    thresholds = _get_grid_series(
        daily, datasets.SCARCITY_PRICE, ceiling=present("daily_value")
    )
    scarcity_hours = (
        explode_hours(prices.join(thresholds, list(GRID_DAY_KEY)), "price")
        .filter("price > ceiling")
        .selectExpr(
            "grid_id",
            _MONTH_START_EXPR,
            f"{hour_start('market_date', 'hour_no')} AS started_at",
            f"{hour_start('market_date', 'hour_no + 1')} AS ended_at",
            "1L AS n_hours",
            "price AS peak_price",
            "price - ceiling AS excess_total",
        )
    )
    agg_exprs = {
        "n_hours": "sum(n_hours)",
        "peak_price": "max(peak_price)",
        "excess_total": "sum(excess_total)",
    }
    monthly_episodes = merge_adjacent_intervals(
        scarcity_hours, ["grid_id", "month_start"], **agg_exprs
    )
    return merge_adjacent_intervals(monthly_episodes, ["grid_id"], **agg_exprs)


def compute_price_profile(hourly: DataFrame) -> DataFrame:
    """Compute monthly statistics of each grid's hourly prices, including exact percentiles.

    A month has at most 744 prices, so it is safe to collect them into a sorted array.
    """
    series = {"price": datasets.SPOT_PRICE, "demand": datasets.DEMAND}
    grid_days = pivot_datasets(
        hourly.filter(_IS_GRID_ENTITY), hour_values(), series
    ).selectExpr("*", _MONTH_START_EXPR)
    weight_expr = "CASE WHEN demand > 0 THEN demand END"
    monthly_stats = (
        explode_hours(grid_days, *series)
        .filter("price IS NOT NULL")
        .groupBy("grid_id", "month_start")
        .agg(
            *to_aliased_columns(
                n_hours="count(*)",
                mean_price="avg(price)",
                prices="sort_array(collect_list(price))",
                peak="min(struct(-price AS depth, market_date, hour_no))",
                weighted_price=f"sum(price * {weight_expr}) / sum({weight_expr})",
            )
        )
    )
    percentile_exprs = (
        f"element_at(prices, CAST({nearest_rank(percent, 'n_hours')} AS int)) AS p{percent}"
        for percent in (10, 50, 90)
    )
    return monthly_stats.selectExpr(
        "grid_id",
        "month_start",
        "n_hours",
        "mean_price",
        *percentile_exprs,
        "element_at(prices, -1) AS max_price",
        f"{hour_start('peak.market_date', 'peak.hour_no')} AS peak_at",
        "weighted_price",
    )
