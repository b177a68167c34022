"""Merge late-arriving, duplicate and corrected rows into stored readings."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import present
from wattloom.operators.versions import current_readings
from wattloom.schema import READING_KEY, READING_VERSION
from wattloom.sources.stored import StoredTable


def upsert_readings(table: StoredTable, batch: DataFrame) -> None:
    """Upsert a batch into a table of current readings.

    The latest version is kept, whether stored or incoming, so the upsert is idempotent and batches
    may arrive in any order. Only stored rows whose key is in the batch are compared and rewritten.
    """
    if table.exists():
        batch = batch.unionByName(table.matching(batch.select(*READING_KEY)))
    table.upsert(current_readings(batch), READING_KEY)


def merge_restated_readings(
    daily_readings: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Merge landed daily lines into the current daily readings, keeping the last line per key.

    `merge_action` marks each row as 'inserted', 'replaced' or 'kept'. A single aggregation
    deduplicates and matches both sides, ranking landed lines above every stored version.
    The result has one row per key and no version columns, and can be the target of another merge.
    """
    version_columns = [
        name for name in READING_VERSION if name in daily_readings.columns
    ]
    sort_key = f"struct({', '.join(['is_landed', 'line_id', *version_columns])})"
    existing = daily_readings.selectExpr(
        *READING_KEY,
        f"{present('daily_value')} AS daily_value",
        "false AS is_landed",
        *version_columns,
    )
    updates = parsed_lines.filter("outcome = 'ok'").selectExpr(
        *READING_KEY, "values[0] AS daily_value", "true AS is_landed", "line_id"
    )
    action_expr = """CASE
        WHEN bool_and(is_landed) THEN 'inserted' WHEN bool_or(is_landed) THEN 'replaced' ELSE 'kept'
    END"""
    return (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            *to_aliased_columns(
                daily_value=f"max_by(daily_value, {sort_key})", merge_action=action_expr
            )
        )
    )
