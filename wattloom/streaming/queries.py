"""Queries that run a streaming job over all available data and return its stored results."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.hours import hour_mask, hour_sum
from wattloom.functions.sql import to_aliased_columns
from wattloom.home import Home
from wattloom.models.settings import QUICK_HYPERPARAMS, Hyperparams
from wattloom.schema import PREDICTION
from wattloom.sources.inputs import read_table, stream_table
from wattloom.streaming.ingest import ResponseIngest
from wattloom.streaming.readings import DailyTotals, FeedFreshness, ScarcityAlerts
from wattloom.streaming.scoring import ErrorMonitor, RequestScorer


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Ingest each call's latest response into raw tables and return totals by series and day."""
    job = ResponseIngest(Home(spark, home_dir))
    job.start(stream_table(spark, data_dir, "api_responses")).awaitTermination()
    group_keys = ["grid_id", "metric_id", "entity_kind", "market_date"]
    daily_total_expr = (
        f"CASE WHEN {hour_mask()} != 0 THEN {hour_sum()} END AS daily_value"
    )
    hourly = job.records["hourly"].read().selectExpr(*group_keys, daily_total_expr)
    return (
        hourly.union(job.records["daily"].read().select(*group_keys, "daily_value"))
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(n_records="count(*)", value_total="sum(daily_value)"))
    )


def stream_current_daily_totals(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Update each grid's daily totals from hourly readings, including late-arriving data."""
    job = DailyTotals(Home(spark, home_dir))
    job.start(stream_table(spark, data_dir, "hourly_readings")).awaitTermination()
    return job.totals.read()


def stream_monitor_metrics(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Incrementally update each grid's RMSE and R2 from the prediction log."""
    job = ErrorMonitor(
        Home(spark, home_dir), read_table(spark, data_dir, "feature_archive")
    )
    job.start(stream_table(spark, data_dir, "prediction_log")).awaitTermination()
    return job.metrics()


def stream_scarcity_alerts(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the days on which the spot price exceeded the scarcity price."""
    job = ScarcityAlerts(Home(spark, home_dir))
    hourly = stream_table(spark, data_dir, "hourly_readings")
    job.start(
        hourly, stream_table(spark, data_dir, "daily_readings")
    ).awaitTermination()
    return job.alerts.read()


def stream_feed_freshness(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Track the count and arrival lag of daily readings by grid and fetch date."""
    job = FeedFreshness(Home(spark, home_dir))
    job.start(stream_table(spark, data_dir, "daily_readings")).awaitTermination()
    return job.days()
