"""Model input monitoring: prediction coverage, training-serving skew and feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattloom.functions.hours import array_sum
from wattloom.functions.sql import array_of, literal, to_aliased_columns
from wattloom.functions.values import start_of_day, start_of_month, present
from wattloom.operators.quantiles import exact_quantiles
from wattloom.plans.monitoring.pairs import PREDICTION_DATE_EXPR, JOIN_KEY
from wattloom.schema import FEATURES, GRID_DAY_KEY

DRIFT_BINS = 10

_FEATURE_NAMES = array_of(map(literal, FEATURES))


def compute_prediction_coverage(log: DataFrame, features: DataFrame) -> DataFrame:
    """Count each grid's days scored never, once or repeatedly, and its unmatched log rows."""
    date_expr = "CAST(prediction_date AS date)"
    logged_days = log.selectExpr(
        "grid_id",
        f"CASE WHEN prediction_date = {start_of_day(date_expr)} THEN {date_expr} END AS market_date",
        "false AS is_known",
    )
    return (
        logged_days.union(features.selectExpr(*GRID_DAY_KEY, "true AS is_known"))
        .groupBy(*GRID_DAY_KEY)
        .agg(
            *to_aliased_columns(
                times="count_if(NOT is_known)", known="bool_or(is_known)"
            )
        )
        .groupBy("grid_id")
        .agg(
            *to_aliased_columns(
                n_never="count_if(known AND times = 0)",
                n_once="count_if(known AND times = 1)",
                n_often="count_if(known AND times > 1)",
                max_times="max(if(known, times, 0))",
                n_off_midnight="sum(if(market_date IS NULL, times, 0))",
                n_unknown_day="sum(if(known OR market_date IS NULL, 0, times))",
            )
        )
    )


def serving_skew(log: DataFrame, features: DataFrame) -> DataFrame:
    """Compare each feature's serving-time value with the feature table's value for the same day."""
    values_expr = array_of(map(present, FEATURES))
    serving_features = log.selectExpr(*JOIN_KEY, f"{values_expr} AS sent")
    stored_features = features.selectExpr(
        "grid_id", PREDICTION_DATE_EXPR, f"{values_expr} AS stored"
    )
    return (
        serving_features.join(stored_features, JOIN_KEY)
        .selectExpr(
            "grid_id",
            "sent",
            "stored",
            f"posexplode({_FEATURE_NAMES}) AS (at, feature)",
        )
        .selectExpr("grid_id", "feature", "sent[at] AS sent", "stored[at] AS stored")
        .groupBy("grid_id", "feature")
        .agg(
            *to_aliased_columns(
                n_pairs="count(*)",
                n_one_missing="count_if((sent IS NULL) != (stored IS NULL))",
                n_different="count_if(sent != stored)",
                max_abs_diff="max(abs(sent - stored))",
            )
        )
    )


def _unpivot_features(df: DataFrame, *id_exprs: str) -> DataFrame:
    """Unpivot to one row per non-missing value, where `feature` is an index into `FEATURES`."""
    unpivot_expr = f"posexplode({array_of(map(present, FEATURES))}) AS (feature, value)"
    return df.selectExpr(*id_exprs, unpivot_expr).filter("value IS NOT NULL")


def compute_feature_drift(log: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each feature's monthly population stability index, using exact training deciles."""
    baseline_values = _unpivot_features(features, "CAST(NULL AS date) AS month_start")
    serving_values = _unpivot_features(
        log, f"{start_of_month('logged_at')} AS month_start"
    )
    percents = [100 * i // DRIFT_BINS for i in range(1, DRIFT_BINS)]
    bin_edges = exact_quantiles(
        baseline_values,
        ["feature"],
        "array(value)",
        percents,
        bin_width=0.0005,
        fixed_keys=True,
    )
    bin_no_expr = " + ".join(
        f"if(quantiles[{i}] < value, 1, 0)" for i in range(DRIFT_BINS - 1)
    )
    # Additive smoothing: add 0.5 to every bin count to avoid ln(0) for empty bins.
    shares_expr = array_of(
        f"(count_if(bin_no = {bin_no}) + 0.5D) / (count(*) + {DRIFT_BINS / 2}D)"
        for bin_no in range(DRIFT_BINS)
    )
    psi_terms_expr = (
        "zip_with(shares, base.shares, (now, usual) -> (now - usual) * ln(now / usual))"
    )
    # Broadcast `bin_edges` (one row per feature). The baseline has a null month, so it sorts first.
    return (
        baseline_values.union(serving_values)
        .join(broadcast(bin_edges), "feature")
        .selectExpr("feature", "month_start", f"{bin_no_expr} AS bin_no")
        .groupBy("feature", "month_start")
        .agg(*to_aliased_columns(n="count(*)", shares=shares_expr))
        .selectExpr(
            "*",
            "first(struct(n, shares)) OVER (PARTITION BY feature ORDER BY month_start) AS base",
        )
        .filter("month_start IS NOT NULL")
        .selectExpr(
            f"{_FEATURE_NAMES}[feature] AS feature",
            "month_start",
            "base.n AS n_archive",
            "n AS n_logged",
            f"{array_sum(psi_terms_expr)} AS psi",
        )
    )
