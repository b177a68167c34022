"""Detect and fill date gaps.

Windows are partitioned by series and see at most one row per day, so their size is bounded by the
date range, regardless of a grid's row count or how often a reading was delivered.
"""

from pyspark.sql import DataFrame

from wattloom import datasets
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import present
from wattloom.operators.versions import current_readings
from wattloom.schema import SERIES_KEY
from wattloom.sources.catalog import DAYS_PER_CALL_EXPR, DAYS_PER_CALL

_PARTITION_BY_SERIES = f"PARTITION BY {', '.join(SERIES_KEY)}"


def find_date_gaps(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """List the missing date ranges within each series and the number of API calls to refetch them.

    Dates are packed into 64-bit bitmaps, which also deduplicates repeated and corrected readings.
    """
    key_cols = ["grain", *SERIES_KEY]
    day_no_expr = "unix_date(market_date) AS day_no"
    bitmaps = (
        hourly.selectExpr("'hourly' AS grain", *SERIES_KEY, day_no_expr)
        .union(daily.selectExpr("'daily' AS grain", *SERIES_KEY, day_no_expr))
        .groupBy(*key_cols, *to_aliased_columns(word_no="shiftright(day_no, 6)"))
        .agg(*to_aliased_columns(bits="bit_or(shiftleft(1L, day_no & 63))"))
    )
    # A set bit can border a gap only if an adjacent bit is unset or it is at a word boundary.
    boundary_bits_expr = "bits & ~(shiftleft(bits, 1) & shiftrightunsigned(bits, 1))"
    next_day_expr = f"lead(day_no) OVER ({_PARTITION_BY_SERIES}, grain ORDER BY day_no)"
    days_per_call = f"if(dataset = '{datasets.RATED_POWER}', 1, {DAYS_PER_CALL})"
    return (
        bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter(f"getbit({boundary_bits_expr}, bit) = 1")
        .selectExpr(
            *key_cols,
            "word_no * 64 + bit AS day_no",
            "getbit(shiftrightunsigned(bits, 1), bit) = 0 AS ends_run",
        )
        .selectExpr("*", f"{next_day_expr} - day_no - 1 AS n_days")
        .filter("ends_run AND n_days > 0")
        .selectExpr(
            *key_cols,
            "date_from_unix_date(day_no + 1) AS gap_start",
            "date_from_unix_date(day_no + n_days) AS gap_end",
            "n_days",
            f"CAST(ceil(n_days / {days_per_call}) AS int) AS n_calls",
        )
    )


def refetch_calls(gaps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plan the API calls a response source needs to backfill all gaps in the catalog's datasets.

    One call returns all of a grid's entities, so gaps are batched. Dates are bucketed by the
    maximum range per call, and each bucket with gaps gets one call, trimmed to just cover them.
    """
    dataset_specs = catalog.selectExpr(
        "grain",
        "dataset",
        "metric_id",
        "entity_kind",
        f"{DAYS_PER_CALL_EXPR} AS span_days",
    )
    first_bucket, last_bucket = (
        f"int(floor(unix_date({date_col}) / span_days))"
        for date_col in ("gap_start", "gap_end")
    )
    return (
        gaps.join(dataset_specs, ["grain", "dataset"])
        .selectExpr(
            "*",
            "grain AS endpoint",
            f"explode(sequence({first_bucket}, {last_bucket})) AS span",
        )
        .groupBy("grid_id", "endpoint", "metric_id", "entity_kind", "span")
        .agg(
            *to_aliased_columns(
                start_date="min(greatest(gap_start, date_from_unix_date(span * span_days)))",
                end_date="max(least(gap_end, date_from_unix_date((span + 1) * span_days - 1)))",
            )
        )
        .drop("span")
    )


def interpolate_days(daily: DataFrame) -> DataFrame:
    """Resample each series to one row per day, filling missing values by linear interpolation.

    `origin` is 'observed', 'interpolated', or 'unknown' for days with no observation on one side.
    Neighbouring observations are found on the stored rows; missing days are generated afterwards.
    """
    window_spec = f"{_PARTITION_BY_SERIES} ORDER BY market_date"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    observation_expr = (
        "CASE WHEN value IS NOT NULL THEN struct(market_date AS day, value) END"
    )
    weight_expr = "datediff(day, earlier.day) / datediff(later.day, earlier.day)"
    return (
        current_readings(daily, value=present("daily_value"))
        .selectExpr(
            *SERIES_KEY,
            "market_date",
            f"coalesce(date_sub(lead(market_date) OVER ({window_spec}), 1), market_date) AS last_day",
            f"last({observation_expr}) IGNORE NULLS OVER ({window_spec} {window_frame}) AS earlier",
            f"lead({observation_expr}) IGNORE NULLS OVER ({window_spec}) AS later",
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, market_date))) AS offset"
        )
        .selectExpr("*", "date_add(market_date, offset) AS day")
        .selectExpr(
            *SERIES_KEY,
            "day AS market_date",
            f"""CASE
                WHEN day = earlier.day THEN earlier.value
                ELSE earlier.value + (later.value - earlier.value) * {weight_expr}
            END AS filled_value""",
            """CASE
                WHEN day = earlier.day THEN 'observed'
                WHEN earlier IS NULL OR later IS NULL THEN 'unknown'
                ELSE 'interpolated'
            END AS origin""",
        )
    )
