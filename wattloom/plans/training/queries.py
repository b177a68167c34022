"""Training jobs on the feature archive and run log in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.values import present
from wattloom.home import Home
from wattloom.models.boosting import fit, split_holdout, filter_labelled, predict
from wattloom.models.registry import get_best_runs, summarise_parameter_effects, utc_now
from wattloom.models.ridge import fit_ridge
from wattloom.models.settings import (
    FULL_GRID,
    QUICK_GRID,
    QUICK_HYPERPARAMS,
    SPOT_PRICE_PROBLEM,
    ProblemSpec,
    Hyperparams,
)
from wattloom.operators.smoothing import apply_exponential_smoothing
from wattloom.plans.training.explain import explain_estimates
from wattloom.plans.training.per_grid import train_per_grid
from wattloom.plans.training.studies import (
    compute_learning_curve,
    run_next_day_backtest,
    compute_permutation_importance,
)
from wattloom.schema import FEATURES, GRID_DAY_KEY, PRICE
from wattloom.sources.inputs import read_table

CURVE_SETTING = Hyperparams(n_estimators=100, max_depth=3, learning_rate=0.1)
SMOOTHING_ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))
RIDGE_PENALTY = 0.1


def _read_feature_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_archive")


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    hyperparams: Hyperparams = QUICK_HYPERPARAMS,
) -> DataFrame:
    """Score the training and holdout sets with a new model and with its saved and reloaded copy."""
    split = split_holdout(_read_feature_archive(spark, data_dir))
    model = fit(split.train, hyperparams)
    registry = Home(spark, home_dir).registry
    reloaded_model = registry.load(registry.save(model)).model
    scored_df = predict(
        reloaded_model, predict(model, split.rows, "predicted_price"), "reloaded_price"
    )
    return scored_df.selectExpr(
        *GRID_DAY_KEY,
        f"{PRICE} AS price",
        "split_side",
        "predicted_price",
        "reloaded_price",
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error after each of 100 trees, to help choose the tree count."""
    return compute_learning_curve(
        split_holdout(_read_feature_archive(spark, data_dir)), CURVE_SETTING
    )


def price_feature_importance(
    spark: SparkSession, data_dir: str, hyperparams: Hyperparams = QUICK_HYPERPARAMS
) -> DataFrame:
    """Rank the features by permutation importance on the holdout set."""
    split = split_holdout(_read_feature_archive(spark, data_dir))
    return compute_permutation_importance(fit(split.train, hyperparams), split.test)


def explain_price_predictions(
    spark: SparkSession, data_dir: str, hyperparams: Hyperparams = QUICK_HYPERPARAMS
) -> DataFrame:
    """Decompose each day's predicted price into the mean prediction and feature contributions."""
    archive_df = _read_feature_archive(spark, data_dir)
    labelled_df = filter_labelled(archive_df)
    return explain_estimates(
        fit(labelled_df, hyperparams), labelled_df, archive_df
    ).selectExpr(
        *GRID_DAY_KEY,
        f"{present(PRICE)} AS price",
        "estimate AS predicted_price",
        "base AS base_price",
        "contributions",
    )


def next_day_price_backtest(
    spark: SparkSession, data_dir: str, hyperparams: Hyperparams = QUICK_HYPERPARAMS
) -> DataFrame:
    """Backtest next-day price forecasts over the last three months."""
    return run_next_day_backtest(_read_feature_archive(spark, data_dir), hyperparams)


def per_grid_price_models(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and log a separate model for every grid with enough history."""
    return train_per_grid(_read_feature_archive(spark, data_dir), Home(spark, home_dir))


def ridge_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge price model whose coefficients show the sign and size of each feature's effect."""
    return fit_ridge(
        _read_feature_archive(spark, data_dir), FEATURES, PRICE, RIDGE_PENALTY
    )


def smooth_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each grid's price by exponential smoothing, as a baseline for the model."""
    prices_df = filter_labelled(_read_feature_archive(spark, data_dir)).selectExpr(
        *GRID_DAY_KEY, f"{PRICE} AS price"
    )
    return apply_exponential_smoothing(
        prices_df, "grid_id", "market_date", "price", SMOOTHING_ALPHAS
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's lowest-MSE run, whose model would be served."""
    return get_best_runs(read_table(spark, data_dir, "model_runs"))


def run_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run performance by logged parameter value within each experiment."""
    return summarise_parameter_effects(read_table(spark, data_dir, "model_runs"))
