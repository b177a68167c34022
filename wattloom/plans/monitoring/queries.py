"""Monitoring reports built from the prediction log and feature archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.home import Home
from wattloom.models.settings import QUICK_HYPERPARAMS, Hyperparams
from wattloom.plans.monitoring import accuracy, inputs
from wattloom.plans.monitoring.pairs import chart_series
from wattloom.plans.monitoring.shadow import run_shadow_test
from wattloom.sources.inputs import read_tables

_TABLES = ("prediction_log", "feature_archive")


def monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RMSE and R2 over all logged predictions that have an actual price."""
    return accuracy.overall_error(*read_tables(spark, data_dir, *_TABLES))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged predictions with their actual prices, in date order for charting."""
    return chart_series(*read_tables(spark, data_dir, *_TABLES))


def monitor_by_run_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model's monthly error with the error logged at training time."""
    return accuracy.compute_error_by_run_and_month(
        *read_tables(spark, data_dir, *_TABLES, "model_runs")
    )


def rolling_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's prediction error over a rolling 30-day window."""
    return accuracy.rolling_error(*read_tables(spark, data_dir, *_TABLES))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten days with the largest absolute prediction error for each grid."""
    return accuracy.worst_days(*read_tables(spark, data_dir, *_TABLES))


def compare_runs_on_shared_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of served models on the days that both scored."""
    return accuracy.compare_runs_pairwise(*read_tables(spark, data_dir, *_TABLES))


def shadow_test_candidate_model(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    hyperparams: Hyperparams = QUICK_HYPERPARAMS,
) -> DataFrame:
    """Rescore logged traffic with a candidate model and compare it with each served model."""
    return run_shadow_test(
        *read_tables(spark, data_dir, *_TABLES), Home(spark, home_dir), hyperparams
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each served model's absolute error."""
    return accuracy.estimate_error_quantiles(*read_tables(spark, data_dir, *_TABLES))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each grid's days scored never, once or repeatedly, and its unmatched log rows."""
    return inputs.compute_prediction_coverage(*read_tables(spark, data_dir, *_TABLES))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between serving-time feature values and the feature table."""
    return inputs.serving_skew(*read_tables(spark, data_dir, *_TABLES))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of serving features from their historical distribution."""
    return inputs.compute_feature_drift(*read_tables(spark, data_dir, *_TABLES))
