"""Market reports built from the readings and entity tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.home import Home
from wattloom.plans.market.load_shapes import cluster_load_shapes
from wattloom.plans.market.plants import (
    compute_capacity_factors,
    compute_dispatch_deviations,
    compute_thermal_intensities,
)
from wattloom.plans.market.prices import (
    merit_order,
    compute_price_profile,
    find_scarcity_episodes,
    compute_spot_values,
)
from wattloom.plans.market.structure import (
    compute_market_concentration,
    compute_generation_mix,
)
from wattloom.plans.market.water import compute_hydrology_indicators
from wattloom.sources.inputs import read_table, read_tables


def generation_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each grid's monthly generation by plant technology."""
    return compute_generation_mix(
        *read_tables(spark, data_dir, "hourly_readings", "market_entities")
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ownership concentration of each grid's monthly generation."""
    return compute_market_concentration(
        *read_tables(spark, data_dir, "hourly_readings", "market_entities")
    )


def plant_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's monthly capacity factor from its output and rated power."""
    return compute_capacity_factors(
        *read_tables(spark, data_dir, "hourly_readings", "daily_readings")
    )


def thermal_plant_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each thermal plant's monthly fuel consumption and emissions per MWh."""
    return compute_thermal_intensities(read_table(spark, data_dir, "hourly_readings"))


def dispatch_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's monthly deviation from its ideal dispatch."""
    return compute_dispatch_deviations(read_table(spark, data_dir, "hourly_readings"))


def marginal_plant_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the marginal plant and the total offered power for each grid and hour."""
    return merit_order(read_table(spark, data_dir, "hourly_readings"))


def spot_value_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value plant output and company demand at the hourly spot price, by month."""
    return compute_spot_values(read_table(spark, data_dir, "hourly_readings"))


def scarcity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which the spot price stayed above the scarcity price."""
    return find_scarcity_episodes(
        *read_tables(spark, data_dir, "hourly_readings", "daily_readings")
    )


def monthly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each grid's spot prices by month: means, percentiles and the peak hour."""
    return compute_price_profile(read_table(spark, data_dir, "hourly_readings"))


def hydrology_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly reservoir fill ratios, and river flows relative to their historical means."""
    return compute_hydrology_indicators(read_table(spark, data_dir, "daily_readings"))


def cluster_load_profiles(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Group daily company load profiles into four clusters and store each cluster's mean."""
    clusters = cluster_load_shapes(read_table(spark, data_dir, "hourly_readings"))
    Home(spark, home_dir).table("load_profiles").replace(clusters.means)
    return clusters.members
