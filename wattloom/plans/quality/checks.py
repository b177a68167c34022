"""Data quality checks: restatements, outlier detection and reconciliation of totals."""

from pyspark.sql import DataFrame

from wattloom import datasets
from wattloom.functions.hours import array_sum, hour_mask, hour_sum, hour_values
from wattloom.functions.sql import constant_literal, to_aliased_columns, is_in
from wattloom.operators.quantiles import exact_quantiles, compute_small_group_quantiles
from wattloom.operators.running import (
    MAX_GROUP_ROWS,
    has_large_group,
    find_large_groups,
    with_running_total,
)
from wattloom.operators.versions import current_readings
from wattloom.schema import GRID_DAY_KEY, READING_KEY, READING_VERSION, SERIES_KEY
from wattloom.session import checkpoint_to_shared_dir, materialize_as_parquet

# Quantity -> (plant- or company-level dataset, grid-level dataset).
RECONCILIATION_PAIRS = {
    "generation": (datasets.PLANT_GENERATION, datasets.GENERATION),
    "ideal_generation": (datasets.PLANT_IDEAL_GENERATION, datasets.IDEAL_GENERATION),
    "demand": (datasets.COMPANY_DEMAND, datasets.DEMAND),
}


def restatements(hourly: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compare each restated version of a reading with its previous version.

    The semi join keeps only corrected readings. Consecutive versions are paired by version number,
    so a reading with very many versions is spread across partitions and does not cause skew.
    """
    key_cols = list(READING_KEY)
    # Hash collisions are harmless: they only admit single-version readings, which produce no rows.
    hourly = hourly.selectExpr("*", f"xxhash64({', '.join(key_cols)}) AS key_hash")
    corrected_keys = materialize_as_parquet(
        hourly.groupBy("key_hash")
        .agg(*to_aliased_columns(is_corrected="min(reading_id) < max(reading_id)"))
        .filter("is_corrected")
    )
    versions = checkpoint_to_shared_dir(
        hourly.join(corrected_keys, "key_hash", "left_semi")
        .selectExpr(*key_cols, *READING_VERSION, f"{hour_values()} AS hours")
        .distinct()
    )
    split_groups = has_large_group(versions, key_cols, max_group_rows)
    numbered_versions = with_running_total(
        versions, key_cols, READING_VERSION, "1", "own_no", split_groups
    )

    # Replicate version n into groups n - 1, n and n + 1 so adjacent versions can be compared.
    changed_flags_expr = (
        "zip_with(old.hours, new.hours, (was, now) -> NOT (was <=> now))"
    )
    return (
        numbered_versions.selectExpr(
            *key_cols,
            "own_no",
            "struct(reading_id, fetched_at, hours) AS version",
            "explode(sequence(own_no - 1, own_no + 1)) AS version_no",
        )
        .filter("version_no >= 2")
        .groupBy(*key_cols, "version_no")
        .agg(
            *to_aliased_columns(
                old="max(version) FILTER (WHERE own_no < version_no)",
                new="max(version) FILTER (WHERE own_no = version_no)",
                is_current="bool_and(own_no <= version_no)",
            )
        )
        .filter("new IS NOT NULL")
        .selectExpr(
            "new.reading_id",
            "dataset",
            "market_date",
            "old.reading_id AS previous_reading_id",
            "CAST(version_no AS int) AS version_no",
            "CAST(CAST(new.fetched_at - old.fetched_at AS interval second) AS bigint)"
            " AS delay_seconds",
            f"size(filter({changed_flags_expr}, differs -> differs)) AS n_hours_changed",
            f"{array_sum('old.hours')} AS old_total",
            f"{array_sum('new.hours')} AS new_total",
            "is_current",
        )
    )


def _short_series_with_p95(hourly: DataFrame) -> DataFrame:
    """Return the latest `hours` with `series_p95`, using one shuffle by series for both steps.

    Each task buffers its rows in two sorts at once, so the shuffle partition count is doubled.
    """
    num_partitions = 2 * int(
        hourly.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    latest = current_readings(
        hourly.repartition(num_partitions, *SERIES_KEY), hours=hour_values()
    )
    readings = latest.select(*READING_KEY, "hours")
    readings = compute_small_group_quantiles(
        readings, SERIES_KEY, "hours", [95], keep_rows=True
    )
    return readings.selectExpr(*READING_KEY, "hours", "quantiles[0] AS series_p95")


def _long_series_with_p95(hourly: DataFrame) -> DataFrame:
    """Like `_short_series_with_p95`, but without collecting a whole series in one task."""
    readings = materialize_as_parquet(
        current_readings(hourly, hours=hour_values()).select(*READING_KEY, "hours")
    )
    quantiles = materialize_as_parquet(
        exact_quantiles(readings, SERIES_KEY, "hours", [95], bin_width=0.05)
    )
    readings = readings.join(quantiles, list(SERIES_KEY))
    return readings.selectExpr(*READING_KEY, "hours", "quantiles[0] AS series_p95")


def outliers(
    hourly: DataFrame, spike_factor: float = 10, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Flag current hourly values that are negative or over `spike_factor` times the series p95.

    A series is sorted in memory only if it has at most `max_group_rows` readings, including
    duplicates and corrections. Readings with a null in the series key are never flagged.
    """
    key_cols = list(SERIES_KEY)
    hourly = hourly.dropna(subset=key_cols)
    if has_large_group(hourly, key_cols, max_group_rows):
        long_series = materialize_as_parquet(
            find_large_groups(hourly, key_cols, max_group_rows)
        )
        readings = _short_series_with_p95(
            hourly.join(long_series, key_cols, "left_anti")
        )
        readings = readings.union(
            _long_series_with_p95(hourly.join(long_series, key_cols, "left_semi"))
        )
    else:
        readings = _short_series_with_p95(hourly)
    reason_expr = f"""CASE
        WHEN hour_value < 0 THEN 'negative'
        WHEN series_p95 > 0 AND hour_value > {spike_factor}D * series_p95 THEN 'spike'
    END AS reason"""
    return (
        readings.filter(
            f"array_min(hours) < 0 OR array_max(hours) > {spike_factor}D * series_p95"
        )
        .selectExpr(
            *READING_KEY, "series_p95", "posexplode(hours) AS (offset, hour_value)"
        )
        .selectExpr(
            *READING_KEY,
            "offset + 1 AS hour_no",
            "hour_value",
            "series_p95",
            reason_expr,
        )
        .filter("reason IS NOT NULL")
    )


def reconcile_with_grid_totals(hourly: DataFrame) -> DataFrame:
    """Reconcile daily sums over plants or companies with the reported grid-level totals."""
    quantity_by_dataset = {
        dataset: name for name, pair in RECONCILIATION_PAIRS.items() for dataset in pair
    }
    is_entity_level = is_in(
        "dataset",
        [entity_dataset for entity_dataset, _ in RECONCILIATION_PAIRS.values()],
    )
    total_expr = f"CASE WHEN {hour_mask()} != 0 THEN {hour_sum()} END"
    quantity_expr = (
        f"{constant_literal(quantity_by_dataset, 'map<string, string>')}[dataset]"
    )
    return (
        current_readings(hourly, quantity_by_dataset, total=total_expr)
        .groupBy(*GRID_DAY_KEY, *to_aliased_columns(quantity=quantity_expr))
        .agg(
            *to_aliased_columns(
                n_entities=f"count_if({is_entity_level})",
                entity_total=f"sum(total) FILTER (WHERE {is_entity_level})",
                grid_total=f"sum(total) FILTER (WHERE NOT {is_entity_level})",
            )
        )
        .selectExpr("*", "try_divide(entity_total, grid_total) AS coverage")
    )
