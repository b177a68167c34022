"""Joining and pivoting time series, and exploding hourly arrays into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattloom.functions.sql import literal, to_aliased_columns, is_in
from wattloom.schema import ENTITY_DAY_KEY, HOURS_PER_DAY, READING_VERSION


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, for use as one side of a potentially skewed join.

    Spark splits a skewed join only if both sides come directly from a shuffle. A plain `distinct`
    would share its shuffle with the join; also grouping by a hash forces a separate shuffle.
    """
    hashed_df = df.selectExpr(f"xxhash64({', '.join(keys)}) AS key_hash", *keys)
    return hashed_df.distinct().drop("key_hash")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep ('semi') or drop ('anti') the rows that match `keys_df`, using a null-safe join."""
    lookup_df = keys_df.selectExpr(
        *(f"{name} AS wanted_{name}" for name in keys_df.columns)
    )
    join_condition = " AND ".join(
        f"{name} <=> wanted_{name}" for name in keys_df.columns
    )
    return df.join(lookup_df, expr(join_condition), how)


def outer_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full outer join of two series on their keys.

    Duplicate keys multiply rows. Spark cannot split skewed partitions in a full outer join, so this
    unions an inner join with two anti joins, which it can split. To align more than two series,
    use a single aggregation, as `pivot_datasets` does.
    """
    join_keys = list(keys)
    joined_df = left_df.join(right_df, join_keys)
    for df, other_df in ((left_df, right_df), (right_df, left_df)):
        unmatched_df = df.join(
            distinct_keys(other_df, join_keys), join_keys, "left_anti"
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def pivot_datasets(
    readings_df: DataFrame, value_expr: str, datasets: Mapping[str, str]
) -> DataFrame:
    """Pivot datasets into columns, taking `value_expr` from the latest reading per entity and day.

    `datasets` maps column names to datasets; a column is null where there is no reading.
    Version selection and pivoting share a single aggregation and shuffle.
    """
    version_expr = f"struct({', '.join(READING_VERSION)})"
    agg_exprs = {
        name: f"max_by(value, version) FILTER (WHERE dataset = {literal(dataset)})"
        for name, dataset in datasets.items()
    }
    return (
        readings_df.filter(is_in("dataset", datasets.values()))
        .selectExpr(
            *ENTITY_DAY_KEY,
            "dataset",
            f"{version_expr} AS version",
            f"{value_expr} AS value",
        )
        .groupBy(
            *to_aliased_columns(key_hash=f"xxhash64({', '.join(ENTITY_DAY_KEY)})"),
            *ENTITY_DAY_KEY,
        )
        .agg(*to_aliased_columns(**agg_exprs))
        .drop("key_hash")
    )


def explode_hours(daily_df: DataFrame, *array_cols: str) -> DataFrame:
    """Explode each row into 24, adding `hour_no` and replacing each array with that hour's element.

    A null array produces null for every hour.
    """
    other_cols = [name for name in daily_df.columns if name not in array_cols]
    return daily_df.selectExpr(
        "*", f"explode(sequence(1, {HOURS_PER_DAY})) AS hour_no"
    ).selectExpr(
        *other_cols,
        "hour_no",
        *(f"{name}[hour_no - 1] AS {name}" for name in array_cols),
    )
