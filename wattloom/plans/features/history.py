"""Lag and rolling-window features per grid."""

from pyspark.sql import DataFrame

from wattloom.functions.values import present
from wattloom.operators.windows import with_trailing_aggregates
from wattloom.schema import GRID_DAY_KEY, PRICE

INFLOW = "aportes_energia_sistema_daily"


def build_price_lag_features(features: DataFrame) -> DataFrame:
    """Compute lagged prices and rolling aggregates, using only prior days to avoid leakage."""
    daily_values = features.selectExpr(
        *GRID_DAY_KEY, f"{present(PRICE)} AS price", f"{present(INFLOW)} AS inflow"
    )
    return with_trailing_aggregates(
        daily_values,
        ["grid_id"],
        "market_date",
        price_lag1=("max(price)", 1, 1),
        price_lag7=("max(price)", 7, 7),
        price_mean7=("avg(price)", 7, 1),
        price_mean30=("avg(price)", 30, 1),
        price_max30=("max(price)", 30, 1),
        n_prices30=("count(price)", 30, 1),
        inflow_mean30=("avg(inflow)", 30, 1),
    ).drop("price", "inflow")
