"""Deduplication of redelivered or corrected rows, keeping the latest version."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import identifier, to_aliased_columns, is_in
from wattloom.schema import READING_KEY, READING_VERSION


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest on the `order` columns.

    Uses an aggregate rather than a window, so partial aggregation removes duplicates before the
    shuffle and heavily duplicated keys cause no skew. Spark uses a sort-based aggregate here;
    grouping by a hash of the key first lets the sort compare longs instead of strings.
    """
    non_key_cols = [identifier(name) for name in df.columns if name not in keys]
    latest_expr = (
        f"max_by(struct({', '.join(non_key_cols)}), struct({', '.join(order)}))"
    )
    return (
        df.groupBy(*to_aliased_columns(key_hash=f"xxhash64({', '.join(keys)})"), *keys)
        .agg(*to_aliased_columns(winner=latest_expr))
        .selectExpr(
            *(
                name if name in keys else f"winner.{identifier(name)}"
                for name in df.columns
            )
        )
    )


def current_readings(
    readings: DataFrame, datasets: Iterable[str] | None = None, **value_exprs: str
) -> DataFrame:
    """Return the current reading per series and day: latest `fetched_at`, then highest id.

    `value_exprs` maps aliases to expressions selected alongside the key and version columns. They
    are evaluated before the shuffle, so a job that needs a daily sum does not shuffle all 24 hourly
    values. If none are given, all columns are kept.
    """
    if datasets is not None:
        readings = readings.filter(is_in("dataset", datasets))
    if value_exprs:
        projections = (f"{expr} AS {name}" for name, expr in value_exprs.items())
        readings = readings.selectExpr(*READING_KEY, *READING_VERSION, *projections)
    return get_latest_records(readings, READING_KEY, READING_VERSION)
