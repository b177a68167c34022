"""Running totals over ordered groups of any size.

A window function sorts each group in a single task. This module splits large groups into
consecutive slices that are sorted independently, so only the per-slice subtotals go to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.session import checkpoint_to_shared_dir

MAX_GROUP_ROWS = 100_000


def _over_clause(
    keys: Sequence[str], order: Sequence[str], until: str = "CURRENT ROW"
) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {until})"
    )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the keys that have more than `max_rows` rows, with their `count`."""
    return df.groupBy(*keys).count().filter(f"count > {max_rows}")


def has_large_group(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any key has more than `max_rows` rows. Only the key columns are read."""
    return not find_large_groups(df, keys, max_rows).isEmpty()


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    split_groups: bool = False,
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` per group, including the current row.

    Keys and values must not be null, and `order` must be unique within a group. With
    `split_groups`, range partitioning splits the groups into even slices regardless of skew. Range
    boundaries are sampled, so the slices are checkpointed before being read twice.
    """
    if not split_groups:
        return df.selectExpr("*", f"sum({value}) {_over_clause(keys, order)} AS {name}")
    partitioned = df.repartitionByRange(*keys, *order)
    sliced = checkpoint_to_shared_dir(
        partitioned.selectExpr("*", "spark_partition_id() AS _range")
    )
    return with_running_total_by_slice(sliced, keys, order, value, name, "_range").drop(
        "_range"
    )


def with_running_total_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    slice_by: str,
) -> DataFrame:
    """Like `with_running_total`, but split groups by an expression, such as the year of a date.

    `slice_by` must be non-decreasing when rows are sorted by `order`.
    """
    sliced = df.selectExpr("*", f"{slice_by} AS _slice")
    slice_key = [*keys, "_slice"]
    preceding_total = (
        f"sum(_subtotal) {_over_clause(keys, ['_slice'], until='1 PRECEDING')}"
    )
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(*to_aliased_columns(_subtotal=f"sum({value})"))
        .selectExpr(*slice_key, f"coalesce({preceding_total}, 0) AS _carried")
    )
    return sliced.join(offsets, slice_key).selectExpr(
        *df.columns,
        f"_carried + sum({value}) {_over_clause(slice_key, order)} AS {name}",
    )
