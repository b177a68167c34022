"""Data quality checks on the raw readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans.quality.checks import (
    outliers,
    reconcile_with_grid_totals,
    restatements,
)
from wattloom.plans.quality.gaps import interpolate_days, find_date_gaps, refetch_calls
from wattloom.plans.quality.profiles import (
    estimate_distinct_coverage,
    estimate_hourly_quantiles,
    compute_quality_profile,
)
from wattloom.sources.inputs import read_table, read_tables


def find_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' missing date ranges and the number of API calls needed to backfill them."""
    return find_date_gaps(
        *read_tables(spark, data_dir, "hourly_readings", "daily_readings")
    )


def plan_refetch_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the API calls to backfill all gaps in the readings, sharing calls across entities."""
    catalog_df = read_table(spark, data_dir, "metric_catalog")
    return refetch_calls(find_missing_days(spark, data_dir), catalog_df)


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates in every daily series by linear interpolation."""
    return interpolate_days(read_table(spark, data_dir, "daily_readings"))


def series_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each grid's hourly datasets: duplicates, restatements, missing hours, value range."""
    return compute_quality_profile(read_table(spark, data_dir, "hourly_readings"))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every restatement of an hourly reading, with what changed and how late it arrived."""
    return restatements(read_table(spark, data_dir, "hourly_readings"))


def reconcile_entities_with_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the generation and demand of plants and companies against their grid's totals."""
    return reconcile_with_grid_totals(read_table(spark, data_dir, "hourly_readings"))


def flag_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag negative hourly values and spikes, such as unit errors, before daily aggregation."""
    return outliers(read_table(spark, data_dir, "hourly_readings"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hourly dataset's distribution by hour of day, to set validation thresholds."""
    return estimate_hourly_quantiles(read_table(spark, data_dir, "hourly_readings"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many entities and entity days each dataset covers, by month and overall."""
    return estimate_distinct_coverage(
        *read_tables(spark, data_dir, "hourly_readings", "daily_readings")
    )
