"""Load jobs for the landed lines and raw readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.hours import array_sum, hour_count, hour_sum
from wattloom.functions.sql import to_aliased_columns
from wattloom.home import Home
from wattloom.plans.loading.known_series import (
    DAILY_LAYOUT,
    HOURLY_LAYOUT,
    filter_invalid_lines,
    parse_lines,
)
from wattloom.plans.loading.merging import upsert_readings, merge_restated_readings
from wattloom.schema import HOURS_PER_DAY, READING_KEY, TABLE_SCHEMAS
from wattloom.sources.inputs import read_table, read_tables, ensure_min_partitions
from wattloom.sources.landing import LandingFolder


def read_landed_series(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Validate the hourly landing files, totalling each valid line and quarantining the rest."""
    lines, catalog = read_tables(spark, data_dir, "landed_lines", "metric_catalog")
    parsed = parse_lines(lines, catalog, HOURLY_LAYOUT)
    Home(spark, home_dir).table("bad_hourly_lines").replace(
        filter_invalid_lines(parsed)
    )
    valid_line_exprs = {
        "grid_id": "grid_id",
        "entity_code": "entity_code",
        "market_date": "market_date",
        "n_hours": "size(array_compact(values))",
        "day_total": array_sum("values"),
    }
    detail_exprs = (
        f"CASE WHEN outcome = 'ok' THEN {expr} END AS {name}"
        for name, expr in valid_line_exprs.items()
    )
    return parsed.selectExpr("line_id", "dataset", "outcome", *detail_exprs)


def merge_landed_readings(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Merge the daily landing files into the daily readings, replacing restated days."""
    home = Home(spark, home_dir)
    lines, catalog = read_tables(spark, data_dir, "landed_lines", "metric_catalog")
    parsed = parse_lines(lines, catalog, DAILY_LAYOUT)
    home.table("bad_daily_lines").replace(filter_invalid_lines(parsed))
    merged_table = home.table("merged_daily_readings")
    merged_table.replace(
        merge_restated_readings(read_table(spark, data_dir, "daily_readings"), parsed)
    )
    return merged_table.read()


def upsert_current_readings(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    recent_days: int = 30,
) -> DataFrame:
    """Backfill the table of current hourly readings, then upsert the recently fetched rows."""
    readings = read_table(spark, data_dir, "hourly_readings")
    (cutoff,) = readings.selectExpr(
        f"max(fetched_at) - INTERVAL {recent_days} DAYS"
    ).first()
    is_recent = f"fetched_at > TIMESTAMP_NTZ'{cutoff}'" if cutoff else "false"
    table = Home(spark, home_dir).table("current_readings", dated_by="market_date")
    upsert_readings(table, readings.filter(f"NOT ({is_recent})"))
    upsert_readings(table, readings.filter(is_recent))
    return table.read().selectExpr(
        *READING_KEY,
        "reading_id",
        "fetched_at",
        f"{hour_count()} AS n_hours",
        f"{hour_sum()} AS day_total",
    )


def export_series_jsonl(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Export all hourly readings as JSON Lines, then read the files back and summarise them."""
    export_folder = LandingFolder(spark, f"{Home(spark, home_dir).path}/exports/series")
    export_folder.write_rows(
        ensure_min_partitions(read_table(spark, data_dir, "hourly_readings"))
    )
    return (
        export_folder.read_rows(TABLE_SCHEMAS["hourly_readings"])
        .selectExpr("*", f"{hour_count()} AS n_hours", f"{hour_sum()} AS total")
        .groupBy("dataset", "grid_id", "market_date")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                n_missing=f"sum({HOURS_PER_DAY} - n_hours)",
                value_total="sum(total) FILTER (WHERE n_hours > 0)",
                max_reading_id="max(reading_id)",
                last_fetched_at="max(fetched_at)",
            )
        )
    )
