"""Feature jobs for the readings, API responses and feature archive in a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom import datasets
from wattloom.functions.hours import hour_sum
from wattloom.functions.sql import is_in
from wattloom.home import Home
from wattloom.operators.align import outer_join
from wattloom.operators.correlation import compute_pairwise_correlations
from wattloom.plans.features.daily import daily_features, on_time, with_daily_aggregates
from wattloom.plans.features.from_responses import features_from_responses
from wattloom.plans.features.history import build_price_lag_features
from wattloom.plans.features.hourly import (
    build_hourly_features,
    compute_hourly_totals,
    unpivot_hours,
)
from wattloom.plans.features.incremental import refresh_features
from wattloom.plans.features.measures import GRID_MEASURES, PLANT_MEASURES, Measure
from wattloom.schema import ENTITY_DAY_KEY, GRID_DAY_KEY, MEASURES, TABLE_SCHEMAS
from wattloom.session import materialize_as_parquet
from wattloom.sources.database import Database, get_configured_database, quoted
from wattloom.sources.exports import read_csv, write_csv
from wattloom.sources.inputs import read_with_stored_schema, read_table, read_tables

FEATURE_TABLE = "daily_features"
FIRST_BUILD_UNTIL = datetime(2023, 11, 2)
_READINGS = ("hourly_readings", "daily_readings")


def build_daily_features(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    measures: Sequence[Measure] = GRID_MEASURES,
) -> DataFrame:
    """Aggregate the raw readings to one feature row per grid and day, and write the table."""
    hourly, daily = (
        read_with_stored_schema(spark, data_dir, name) for name in _READINGS
    )
    table = Home(spark, home_dir).features
    table.replace(daily_features(hourly, daily, measures))
    return table.read()


def features_as_first_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time daily features for backtests, as of the end of the following day."""
    return daily_features(*map(on_time, read_tables(spark, data_dir, *_READINGS)))


def refresh_features_incrementally(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    first_build_until: datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Write the features as of a cutoff, then refresh only the days affected by later readings."""
    hourly, daily = read_tables(spark, data_dir, *_READINGS)
    table = Home(spark, home_dir).features
    refresh_features(table, hourly, daily, until=first_build_until)
    actions = refresh_features(table, hourly, daily)
    return (
        table.read()
        .join(actions, list(GRID_DAY_KEY), "left")
        .selectExpr(
            *GRID_DAY_KEY,
            "coalesce(refresh_action, 'kept') AS refresh_action",
            *MEASURES,
        )
    )


def responses_to_features(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Build the feature table from recorded API responses, via landing files and raw tables."""
    responses = read_table(spark, data_dir, "api_responses")
    return features_from_responses(responses, Home(spark, home_dir))


def align_plant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all plant series to one row per plant and day."""
    hourly, daily = read_tables(spark, data_dir, *_READINGS)
    return daily_features(hourly, daily, PLANT_MEASURES, ENTITY_DAY_KEY)


def reduce_hours_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and sum / 24 of each hourly reading, including superseded versions."""
    aggregates = with_daily_aggregates(
        read_with_stored_schema(spark, data_dir, "hourly_readings")
    )
    return aggregates.select(
        "reading_id",
        "dataset",
        "market_date",
        "n_hours",
        "day_sum",
        "day_mean",
        "day_over_24",
    ).distinct()


def hourly_system_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emissions, fuel and available power across a grid's plants for each hour."""
    plant_datasets = [datasets.EMISSIONS, datasets.FUEL, datasets.AVAILABILITY]
    return compute_hourly_totals(
        read_table(spark, data_dir, "hourly_readings"), plant_datasets
    )


def outer_join_two_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join export and import readings on grid and day."""
    readings = materialize_as_parquet(
        read_table(spark, data_dir, "hourly_readings")
        .filter(is_in("dataset", [datasets.EXPORTS, datasets.IMPORTS]))
        .selectExpr(*GRID_DAY_KEY, "dataset", "reading_id", f"{hour_sum()} AS total")
    )

    def select_flows(dataset: str, direction: str) -> DataFrame:
        return readings.filter(readings.dataset == dataset).selectExpr(
            *GRID_DAY_KEY,
            f"reading_id AS {direction}_reading_id",
            f"total AS {direction}s",
        )

    exports = select_flows(datasets.EXPORTS, "export")
    imports = select_flows(datasets.IMPORTS, "import")
    return outer_join(exports, imports, GRID_DAY_KEY).select(
        *GRID_DAY_KEY, "export_reading_id", "import_reading_id", "exports", "imports"
    )


def unpivot_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the current readings from wide format to one timestamped row per hour."""
    return unpivot_hours(read_table(spark, data_dir, "hourly_readings"))


def hourly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table of the price model's ten hourly inputs at hourly granularity."""
    return build_hourly_features(read_table(spark, data_dir, "hourly_readings"))


def lag_and_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged prices and rolling aggregates for each archived day from prior days only."""
    return build_price_lag_features(read_table(spark, data_dir, "feature_archive"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the fifteen measures for each grid."""
    archive = read_table(spark, data_dir, "feature_archive")
    return compute_pairwise_correlations(
        archive, ["grid_id"], MEASURES
    ).withColumnsRenamed(
        {"column_a": "measure_a", "column_b": "measure_b", "n_rows": "n_days"}
    )


def export_features_csv(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Export the feature archive as CSV and read the exported files back."""
    path = f"{Home(spark, home_dir).path}/exports/{FEATURE_TABLE}"
    write_csv(read_table(spark, data_dir, "feature_archive"), path)
    return read_csv(spark, path, TABLE_SCHEMAS["feature_archive"])


def publish_features_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the database's feature table with the archive and read it back with a SQL query."""
    database = database or get_configured_database(spark, or_in_memory=True)
    database.replace_table(
        read_table(spark, data_dir, "feature_archive"), FEATURE_TABLE
    )
    return database.query(
        spark, f"SELECT * FROM {quoted(FEATURE_TABLE)}", split_by="market_date"
    )
