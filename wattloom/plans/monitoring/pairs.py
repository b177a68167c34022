"""Join logged predictions to actual daily prices.

A log row matches a day only if its `prediction_date` is midnight on that day. The log has no unique
key, so a day scored twice counts twice. The join has no broadcast hint, and reports group by keys
other than the join key, which lets Spark split skewed partitions for frequently scored days.
"""

from pyspark.sql import DataFrame

from wattloom.functions.values import start_of_day, present
from wattloom.schema import GRID_DAY_KEY, PREDICTION, PRICE

JOIN_KEY = ["grid_id", "prediction_date"]
PREDICTION_DATE_EXPR = f"{start_of_day('market_date')} AS prediction_date"
IS_COMPLETE_PAIR = "real_value IS NOT NULL AND predicted_value IS NOT NULL"
ERROR_EXPR = "(predicted_value - real_value)"


def join_predictions_to_actuals(
    log: DataFrame, prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `market_date`, `real_value` and `predicted_value` to log rows; NaN becomes null.

    `prices` is any table with one row per grid and day, such as the archive or the replay set.
    """
    actuals = prices.selectExpr(
        "grid_id",
        "market_date",
        PREDICTION_DATE_EXPR,
        f"{present(PRICE)} AS real_value",
    )
    predictions = log.selectExpr("*", f"{present(PREDICTION)} AS predicted_value")
    return predictions.join(actuals, JOIN_KEY, how)


def get_complete_pairs(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the joined rows that have both an actual price and a prediction."""
    return join_predictions_to_actuals(log, prices).filter(IS_COMPLETE_PAIR)


def chart_series(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Return all joined rows in date order. Secondary sort keys spread skewed days across tasks."""
    pairs = join_predictions_to_actuals(log, prices).select(
        *GRID_DAY_KEY, "real_value", "predicted_value"
    )
    return pairs.orderBy("market_date", "grid_id", "predicted_value")
