"""Row-wise aggregations over the hour columns of a wide table. Null and NaN values are skipped."""

from collections.abc import Sequence

from wattloom.functions.sql import array_of
from wattloom.functions.values import start_of_day, or_zero, present
from wattloom.schema import HOURS


def hour_sum(hour_cols: Sequence[str] = HOURS) -> str:
    """Sum the hour columns in order, returning 0 if all are missing."""
    return f"({' + '.join(map(or_zero, hour_cols)) or '0D'})"


def hour_mask(hour_cols: Sequence[str] = HOURS) -> str:
    """Build a bitmask with one bit set for each non-missing hour.

    Masks combine with `bit_or`, so a group's hours can be counted without shuffling 24 columns.
    """
    bits = (
        f"if({present(column)} IS NULL, 0, {1 << bit})"
        for bit, column in enumerate(hour_cols)
    )
    return f"({' | '.join(bits) or '0'})"


def hour_count(hour_cols: Sequence[str] = HOURS) -> str:
    """Count the non-missing hours."""
    return f"bit_count({hour_mask(hour_cols)})"


def hour_values(hour_cols: Sequence[str] = HOURS) -> str:
    """Return the hour columns as an array, with null for missing values."""
    return array_of(map(present, hour_cols))


def array_sum(array_expr: str) -> str:
    """Sum an array's non-null doubles, returning 0 if there are none."""
    return f"aggregate({array_expr}, 0D, (so_far, term) -> so_far + coalesce(term, 0D))"


def array_sum_or_null(array_expr: str) -> str:
    """Sum an array's non-null doubles, returning null if there are none, like SQL `SUM`."""
    merge_lambda = "(so_far, term) -> coalesce(so_far + term, so_far, term)"
    return f"aggregate({array_expr}, CAST(NULL AS double), {merge_lambda})"


def hour_start(day: str, hour_number: str) -> str:
    """Return an hour's start timestamp. Hour 1 starts at midnight and every day has 24 hours."""
    return f"({start_of_day(day)} + INTERVAL 1 HOUR * ({hour_number} - 1))"
