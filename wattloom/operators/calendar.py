"""Expanding date ranges into months and chunks."""

from pyspark.sql import DataFrame

ORDERED_RANGE = "start_date <= end_date"


def explode_range_to_months(ranges_df: DataFrame) -> DataFrame:
    """Explode each range to one row per month, from January of its start year through its end month.

    Adds `month_start` and `month_end`. Ranges that are reversed or have a null bound are dropped.
    """
    year_start = "trunc(start_date, 'year')"
    last_offset = "(year(end_date) - year(start_date)) * 12 + month(end_date) - 1"
    months = f"transform(sequence(0, {last_offset}), offset -> add_months({year_start}, offset))"
    return (
        ranges_df.filter(ORDERED_RANGE)
        .selectExpr("*", f"explode({months}) AS month_start")
        .selectExpr("*", "last_day(month_start) AS month_end")
    )


def split_range_into_chunks(ranges_df: DataFrame, chunk_days: str) -> DataFrame:
    """Split each inclusive date range into consecutive chunks of `chunk_days` days.

    Adds `chunk_no` (zero-based), `chunk_start` and `chunk_end`. The last chunk is truncated at
    `end_date`. Ranges that are reversed or have a null bound are dropped.
    """
    last_chunk_no = f"CAST(datediff(end_date, start_date) div ({chunk_days}) AS int)"
    return (
        ranges_df.filter(ORDERED_RANGE)
        .selectExpr("*", f"explode(sequence(0, {last_chunk_no})) AS chunk_no")
        .selectExpr(
            "*",
            f"date_add(start_date, chunk_no * ({chunk_days})) AS chunk_start",
            f"least(date_add(start_date, (chunk_no + 1) * ({chunk_days}) - 1), end_date) AS chunk_end",
        )
    )
