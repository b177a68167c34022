"""Prediction error metrics: overall, per run, over time and for the worst days."""

from pyspark.sql import DataFrame

from wattloom.functions.metrics import r2, regression_metrics, rmse
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import format_decimal, start_of_month, present
from wattloom.operators.versions import get_latest_records
from wattloom.operators.windows import with_trailing_aggregates
from wattloom.plans.monitoring.pairs import (
    IS_COMPLETE_PAIR,
    ERROR_EXPR,
    get_complete_pairs,
    join_predictions_to_actuals,
)
from wattloom.schema import GRID_DAY_KEY
from wattloom.session import materialize_as_parquet

_RUN_ID_EXPR = "coalesce(run_id, 'unknown')"
_VALUE_COLUMNS = ("real_value", "predicted_value")
# The relative rank error of approx_percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def overall_error(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row with overall error metrics and counts of incomplete and unmatched log rows."""
    return (
        join_predictions_to_actuals(log, prices, "left")
        .agg(
            *to_aliased_columns(
                n_pairs=f"count_if({IS_COMPLETE_PAIR})",
                n_incomplete=f"count_if(market_date IS NOT NULL AND NOT ({IS_COMPLETE_PAIR}))",
                n_unmatched="count_if(market_date IS NULL)",
                **regression_metrics(*_VALUE_COLUMNS),
            )
        )
        .selectExpr(
            "*",
            f"{format_decimal('rmse', 2)} AS rmse_text",
            f"{format_decimal('r2', 3)} AS r2_text",
        )
    )


def compute_error_by_run_and_month(
    log: DataFrame, prices: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare each run's monthly serving error with the error logged at training time."""
    logged_metrics = runs.selectExpr("run_id", f"{present('rmse')} AS logged_rmse")
    return (
        get_complete_pairs(log, prices)
        .groupBy(
            *to_aliased_columns(
                run_id=_RUN_ID_EXPR, month_start=start_of_month("logged_at")
            )
        )
        .agg(
            *to_aliased_columns(
                n_pairs="count(*)",
                bias=f"avg({ERROR_EXPR})",
                mae=f"avg(abs({ERROR_EXPR}))",
                rmse=rmse(*_VALUE_COLUMNS),
                r2=r2(*_VALUE_COLUMNS),
            )
        )
        .join(logged_metrics, "run_id", "left")
        .selectExpr(
            "*", "CASE WHEN logged_rmse > 0 THEN rmse / logged_rmse END AS rmse_ratio"
        )
    )


def estimate_error_quantiles(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each run's absolute error."""
    quantiles_expr = f"approx_percentile(abs({ERROR_EXPR}), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        get_complete_pairs(log, prices)
        .groupBy(*to_aliased_columns(run_id=_RUN_ID_EXPR))
        .agg(
            *to_aliased_columns(
                n_pairs="count(*)",
                max_error=f"max(abs({ERROR_EXPR}))",
                at=quantiles_expr,
            )
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def rolling_error(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the error for each scored day and for the 30-calendar-day window ending on it."""
    agg_exprs = {
        "n_day": "count(*)",
        "squared": f"sum(pow({ERROR_EXPR}, 2))",
        "plain": f"sum(abs({ERROR_EXPR}))",
    }
    daily_errors = (
        get_complete_pairs(log, prices)
        .groupBy(*GRID_DAY_KEY)
        .agg(*to_aliased_columns(**agg_exprs))
    )
    return with_trailing_aggregates(
        daily_errors,
        ["grid_id"],
        "market_date",
        n_30d=("sum(n_day)", 29, 0),
        squared_30d=("sum(squared)", 29, 0),
        plain_30d=("sum(plain)", 29, 0),
    ).selectExpr(
        *GRID_DAY_KEY,
        "n_day",
        "sqrt(squared / n_day) AS day_rmse",
        "n_30d",
        "sqrt(squared_30d / n_30d) AS rmse_30d",
        "plain_30d / n_30d AS mae_30d",
    )


def worst_days(log: DataFrame, prices: DataFrame, per_grid: int = 10) -> DataFrame:
    """Rank each grid's days by their largest absolute error and keep the top `per_grid`.

    Spark applies the limit in every task before the shuffle, which avoids a full sort per grid.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY grid_id ORDER BY abs_error DESC, market_date)"
    )
    return (
        get_complete_pairs(log, prices)
        .groupBy(*GRID_DAY_KEY, "real_value")
        .agg(
            *to_aliased_columns(
                low="min(predicted_value)",
                high="max(predicted_value)",
                times="count(*)",
            )
        )
        .selectExpr(
            *GRID_DAY_KEY,
            "real_value",
            "if(abs(high - real_value) > abs(low - real_value), high, low) AS predicted_value",
            "greatest(abs(high - real_value), abs(low - real_value)) AS abs_error",
            "times AS n_predictions",
        )
        .selectExpr("grid_id", f"{rank_expr} AS error_rank", "* EXCEPT (grid_id)")
        .filter(f"error_rank <= {per_grid}")
    )


def compare_runs_pairwise(
    log: DataFrame, prices: DataFrame, runs_per_task: int = 256
) -> DataFrame:
    """Compare each pair of runs on the days both scored, using their latest prediction per day.

    Predictions are deduplicated before the self-join, and its output is partially aggregated, so
    only totals per run pair are shuffled. Days with more than `runs_per_task` runs are salted.
    """
    predictions = get_complete_pairs(
        log.filter("run_id IS NOT NULL"), prices
    ).selectExpr(
        *GRID_DAY_KEY,
        "run_id",
        "logged_at",
        "predicted_value",
        f"abs({ERROR_EXPR}) AS miss",
    )
    latest_predictions = get_latest_records(
        predictions, [*GRID_DAY_KEY, "run_id"], ["logged_at", "predicted_value"]
    )
    errors = materialize_as_parquet(
        latest_predictions.select(*GRID_DAY_KEY, "run_id", "miss")
    )
    multi_run_days = (
        errors.groupBy(*GRID_DAY_KEY)
        .count()
        .filter("count > 1")
        .selectExpr(*GRID_DAY_KEY, f"ceil(count / {runs_per_task}) AS n_salts")
    )
    errors = errors.join(multi_run_days, list(GRID_DAY_KEY))
    errors_a = errors.selectExpr(
        *GRID_DAY_KEY,
        "pmod(xxhash64(run_id), n_salts) AS salt",
        "run_id AS run_a",
        "miss AS miss_a",
    )
    errors_b = errors.selectExpr(
        *GRID_DAY_KEY,
        "explode(sequence(0, n_salts - 1)) AS salt",
        "run_id AS run_b",
        "miss AS miss_b",
    )
    return (
        errors_a.join(errors_b, [*GRID_DAY_KEY, "salt"])
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b")
        .agg(
            *to_aliased_columns(
                n_days="count(*)",
                rmse_a="sqrt(avg(miss_a * miss_a))",
                rmse_b="sqrt(avg(miss_b * miss_b))",
                n_a_closer="count_if(miss_a < miss_b)",
                n_b_closer="count_if(miss_b < miss_a)",
            )
        )
    )
