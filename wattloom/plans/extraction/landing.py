"""Write response records to the landing folder as JSON Lines, preserving all fields."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattloom.functions.sql import array_of, literal, is_in
from wattloom.operators.flatten import (
    MAX_COLUMNS,
    collect_field_names,
    pad_missing_fields,
    render_json_lines,
)
from wattloom.session import checkpoint_to_shared_dir, collect_at_most
from wattloom.sources.catalog import REFERENCE_LISTS
from wattloom.sources.inputs import create_local_dataframe, ensure_min_partitions
from wattloom.sources.landing import LandingFolder
from wattloom.sources.responses import answers, parse_record_fields, parse_typed_records
from wattloom.sources.stored import StoredTable

LIST_KEY = ("grid_id", "metric_id", "entity_kind")

_MONTH_KEY = ["dataset", "month"]
_LEDGER_SCHEMA = "dataset string, month string, n_chunks bigint, names array<string>, layout array<string>"


class LandedLists(NamedTuple):
    """The records that were written, and the list calls that have no usable response."""

    records: DataFrame
    unanswered: DataFrame


def _render_lines(
    records: DataFrame, keep_cols: list[str], separator: str
) -> DataFrame:
    grid_field = "named_struct('key', 'grid_id', 'value', CAST(grid_id AS variant))"
    records = records.selectExpr(
        *keep_cols, f"concat(array({grid_field}), fields) AS fields"
    )
    return render_json_lines(records, keep_cols, separator)


def _write_to_landing(
    lines: DataFrame, landing: LandingFolder, expected_datasets: Iterable[str]
) -> None:
    schemas = {
        dataset: fields
        for (dataset,), fields in collect_field_names(lines, ["dataset"]).items()
    }
    landing.write_lines(
        pad_missing_fields(lines, "dataset", schemas),
        set(expected_datasets) - schemas.keys(),
    )


def _render_series_lines(responses: DataFrame, keep_cols: list[str]) -> DataFrame:
    return _render_lines(
        parse_record_fields(responses, ["hourly", "daily"], [*keep_cols, "grid_id"]),
        keep_cols,
        "_",
    )


def land_series(
    responses: DataFrame, landing: LandingFolder, datasets: Iterable[str]
) -> None:
    """Overwrite `datasets` with the records of hourly and daily responses tagged with a `dataset`.

    Each line contains the grid, the item's date and the record's fields, with nested names joined by '_'.
    """
    _write_to_landing(_render_series_lines(responses, ["dataset"]), landing, datasets)


def land_changed_months(
    responses: DataFrame,
    landing: LandingFolder,
    ledger: StoredTable,
    datasets: set[str],
) -> None:
    """Like `land_series`, but write only the changed months. `responses` must be append-only.

    `ledger` has one row per dataset and landed month. A month is rewritten if it has new responses
    or if the dataset's schema has changed, because every line includes all columns.
    """
    responses = responses.selectExpr("*", "left(string(start_date), 7) AS month")
    chunk_counts = {
        (dataset, month): n
        for dataset, month, n in responses.groupBy(*_MONTH_KEY).count().collect()
    }
    on_disk = {
        (dataset, month) for dataset in datasets for month in landing.months(dataset)
    }
    ledger_rows = (
        {(r.dataset, r.month): r for r in ledger.read().collect()}
        if ledger.exists()
        else {}
    )
    unchanged = {
        key
        for key in on_disk & ledger_rows.keys()
        if ledger_rows[key].n_chunks == chunk_counts.get(key)
    }

    def render_months(months: set[tuple]) -> DataFrame:
        month_filter = is_in("concat(dataset, '/', month)", map("/".join, months))
        return _render_series_lines(
            ensure_min_partitions(responses.filter(month_filter)), _MONTH_KEY
        )

    lines = render_months(chunk_counts.keys() - unchanged)
    fields_by_month = {
        key: set(ledger_rows[key].names) for key in unchanged
    } | collect_field_names(lines, _MONTH_KEY)
    schemas = {dataset: set() for dataset in datasets}
    for (dataset, _), fields in fields_by_month.items():
        schemas[dataset] |= fields
    schema_changed = {
        key for key in unchanged if set(ledger_rows[key].layout) != schemas[key[0]]
    }
    if schema_changed:
        lines = lines.unionByName(render_months(schema_changed))

    # Remove months from the ledger before rewriting them, so an interrupted write cannot look complete.
    def write_ledger(keys: Iterable[tuple]) -> None:
        other_rows = [
            row.asDict()
            for (dataset, _), row in ledger_rows.items()
            if dataset not in datasets
        ]
        entries = [
            (
                *key,
                chunk_counts[key],
                sorted(fields_by_month[key]),
                sorted(schemas[key[0]]),
            )
            for key in keys
        ]
        rows = other_rows + [
            dict(zip([*_MONTH_KEY, "n_chunks", "names", "layout"], row))
            for row in entries
        ]
        ledger.replace(create_local_dataframe(ledger.spark, rows, _LEDGER_SCHEMA))

    up_to_date = unchanged - schema_changed
    if ledger_rows:
        write_ledger(up_to_date)
    landing.write_lines(
        lines.select("dataset", "line").limit(0), datasets - dict(up_to_date).keys()
    )
    landing.write_months(
        pad_missing_fields(lines, "dataset", schemas), on_disk - fields_by_month.keys()
    )
    write_ledger(fields_by_month)


def plan_list_calls(grids: DataFrame) -> DataFrame:
    """Plan the six reference list calls for each distinct `grid_id`."""
    lists = array_of(
        f"struct({literal(metric)}, {literal(kind)})"
        for metric, kind, _ in REFERENCE_LISTS
    )
    return (
        grids.select("grid_id")
        .distinct()
        .selectExpr(
            "grid_id",
            "'lists' AS endpoint",
            f"inline({lists}) AS (metric_id, entity_kind)",
            "CAST(NULL AS date) AS start_date",
            "CAST(NULL AS date) AS end_date",
        )
    )


def land_lists(
    responses: DataFrame, grids: DataFrame, landing: LandingFolder
) -> LandedLists:
    """Land the latest usable version of each grid's reference lists, one dataset per list.

    Nested names are joined by '.', and strings are preserved exactly as received. Lists missing
    from the catalog use their metric id as the dataset name.
    """
    latest_responses = checkpoint_to_shared_dir(
        answers(responses.filter("endpoint = 'lists'"), LIST_KEY)
    )
    map_entries = ", ".join(
        f"{literal(metric)}, {literal(dataset)}"
        for metric, _, dataset in REFERENCE_LISTS
    )
    lists = latest_responses.selectExpr(
        "*", f"coalesce(map({map_entries})[metric_id], metric_id) AS dataset"
    )
    records = parse_record_fields(
        lists, ["lists"], ["dataset", "grid_id"], with_parent=False
    )
    dataset_rows = collect_at_most(
        lists.select("dataset").distinct(), MAX_COLUMNS, "kinds of list"
    )
    _write_to_landing(
        _render_lines(records, ["dataset"], "."),
        landing,
        (row.dataset for row in dataset_rows),
    )
    return LandedLists(
        records=parse_typed_records(latest_responses, "lists", LIST_KEY),
        unanswered=plan_list_calls(grids).join(
            latest_responses, list(LIST_KEY), "left_anti"
        ),
    )
