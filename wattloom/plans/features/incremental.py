"""Incrementally refresh a stored feature table by recomputing only the affected days.

Progress is tracked per input file. No column can serve as a global watermark, because a correction
may arrive with a `fetched_at` equal to or earlier than that of rows already processed.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wattloom.functions.sql import is_in
from wattloom.plans.features.daily import daily_features
from wattloom.plans.features.measures import GRID_MEASURES, Measure
from wattloom.schema import GRID_DAY_KEY
from wattloom.session import materialize_as_parquet
from wattloom.sources.inputs import create_local_dataframe
from wattloom.sources.stored import StoredTable

_LEDGER_NOTE = "input_ledger"
_FILE_FINGERPRINT = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
    unix_millis(_metadata.file_modification_time))"""
# Watermarks are strings that sort chronologically. These sentinels sort first and last.
_UNREAD, _WHOLLY_READ = "", "all"


def _list_input_files(readings: DataFrame) -> list[str] | None:
    """Return fingerprints of the files in Spark's scan, or None if the source is not file-based."""
    try:
        fingerprints = readings.selectExpr(_FILE_FINGERPRINT)
    except AnalysisException:
        return None
    return [fingerprint for (fingerprint,) in fingerprints.distinct().collect()]


def _filter_unprocessed(
    readings: DataFrame, files: list[str] | None, watermarks: dict[str, str]
) -> DataFrame:
    """Filter to rows not yet processed by a refresh. The scan skips fully processed files."""
    if files is None:
        return readings
    is_unprocessed = lit(False)
    for watermark in {watermarks.get(file, _UNREAD) for file in files} - {_WHOLLY_READ}:
        file_filter = is_in(
            _FILE_FINGERPRINT,
            (file for file in files if watermarks.get(file, _UNREAD) == watermark),
        )
        is_unprocessed |= expr(
            f"{file_filter} AND fetched_at >= TIMESTAMP_NTZ'{watermark}'"
            if watermark
            else file_filter
        )
    return readings.filter(is_unprocessed)


def _find_affected_days(
    hourly: DataFrame, daily: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    def select_day_keys(readings: DataFrame, is_hourly: bool) -> DataFrame:
        datasets = [
            measure.dataset for measure in measures if measure.is_hourly == is_hourly
        ]
        return readings.filter(is_in("dataset", datasets)).select(*GRID_DAY_KEY)

    return (
        select_day_keys(hourly, True)
        .unionByName(select_day_keys(daily, False))
        .distinct()
    )


def _filter_to_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Filter readings to the given days with a semi join.

    After a join on grid and day, Spark would reuse that partitioning for the aggregations and
    process a skewed day in a single task. Using a hash as the join key prevents this; a collision
    only recomputes one extra day.
    """
    day_hash = f"xxhash64({', '.join(GRID_DAY_KEY)}) AS day_hash"
    return readings.selectExpr("*", day_hash).join(
        days.selectExpr(day_hash), "day_hash", "semi"
    )


def refresh_features(
    table: StoredTable,
    hourly: DataFrame,
    daily: DataFrame,
    until: datetime | None = None,
    measures: Sequence[Measure] = GRID_MEASURES,
) -> DataFrame:
    """Fully recompute and upsert the days affected by new or modified input files.

    Readings fetched at or after `until`, if set, are deferred to a later refresh. Progress cannot
    be tracked for readings not read directly from files, so all their days are recomputed. Files
    are marked as processed only after the upsert, so an interrupted refresh is safe to retry.

    Returns the affected days with their `refresh_action`, 'inserted' or 'updated'.
    """
    keys = list(GRID_DAY_KEY)
    # Overwriting the table clears its `notes()` metadata, which starts a new ledger.
    ledger_id = table.notes().get(_LEDGER_NOTE) or uuid.uuid4().hex
    ledger = StoredTable(table.spark, f"{table.path}/inputs/{ledger_id}")
    watermarks = dict(ledger.read().collect()) if ledger.exists() else {}
    if until:
        before_cutoff = f"fetched_at < TIMESTAMP_NTZ'{until}'"
        hourly, daily = hourly.filter(before_cutoff), daily.filter(before_cutoff)
    input_files = _list_input_files(hourly), _list_input_files(daily)
    new_readings = (
        _filter_unprocessed(df, files, watermarks)
        for df, files in zip((hourly, daily), input_files)
    )
    affected_days = materialize_as_parquet(_find_affected_days(*new_readings, measures))

    # A literal date range is pushed down to the scans, which can then skip files before the join.
    min_date, max_date = affected_days.selectExpr(
        "min(market_date)", "max(market_date)"
    ).first()
    in_range = (
        f"market_date BETWEEN DATE'{min_date}' AND DATE'{max_date}'"
        if min_date
        else "false"
    )
    existing_rows = (
        table.read().filter(in_range)
        if table.exists()
        else affected_days.filter("false")
    )
    if watermarks:
        hourly, daily = (
            _filter_to_days(df.filter(in_range), affected_days)
            for df in (hourly, daily)
        )
    table.upsert(
        daily_features(hourly, daily, measures), keys, **{_LEDGER_NOTE: ledger_id}
    )

    new_watermark = str(until) if until else _WHOLLY_READ
    ledger_rows = (
        {"file": file, "read_until": new_watermark}
        for files in input_files
        for file in files or ()
    )
    ledger.replace(
        create_local_dataframe(
            table.spark, ledger_rows, "file string, read_until string"
        )
    )
    existing_keys = existing_rows.selectExpr(*keys, "'updated' AS refresh_action")
    return affected_days.join(existing_keys, keys, "left").fillna(
        "inserted", ["refresh_action"]
    )
