"""Load a landing folder into typed tables using schema inference."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from wattloom.functions.documents import parse_json_document
from wattloom.functions.sql import identifier, literal
from wattloom.operators.column_types import count_value_types, profile_columns
from wattloom.operators.columns import with_column_evaluated_once
from wattloom.operators.flatten import MAX_COLUMNS
from wattloom.session import collect_at_most, map_concurrently, materialize_as_parquet
from wattloom.sources.landing import DATASET_FILE_NAME_EXPR, LandingFolder
from wattloom.sources.raw_tables import TABLE_COLUMN, RawTables
from wattloom.sources.stored import StoredTable

# (name, type, is_mixed) per column, sorted by name. Mixed columns are strings that include numbers.
Layout = tuple[tuple[str, str, bool], ...]

# From the end of the previous match, consume JSON strings and non-numeric text, then one number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def _records(lines: DataFrame, schema: str = "map<string, string>") -> DataFrame:
    return with_column_evaluated_once(
        lines, "fields", parse_json_document("line", schema)
    )


def _parse_typed_rows(lines: DataFrame, layout: Layout, *extra_exprs: str) -> DataFrame:
    """Parse JSON lines into the layout's typed columns.

    Parsing normalises numbers, e.g. 1.50 to 1.5. To preserve the original formatting, mixed-type
    string columns read them from a second parse of the line with its numbers quoted.
    """
    fields, mixed_fields, column_exprs = [], [], []
    for name, stored_type, is_mixed in layout:
        name = identifier(name)
        fields.append(f"{name}: {stored_type}")
        # Empty strings already parse to null for dates and numbers, so only strings need nullif.
        value_expr = (
            f"nullif(fields.{name}, '')"
            if stored_type == "string"
            else f"fields.{name}"
        )
        if is_mixed:
            mixed_fields.append(f"{name}: string")
            value_expr = (
                f"if(spelt.{name} RLIKE '^-?[0-9]', spelt.{name}, {value_expr})"
            )
        column_exprs.append(f"{value_expr} AS {name}")
    records = _records(lines, f"struct<{', '.join(fields)}>").filter(
        "fields IS NOT NULL"
    )
    if mixed_fields:
        quoted_expr = (
            f"regexp_replace(line, {literal(_NEXT_NUMBER_PATTERN)}, '$1\"$2\"')"
        )
        reparse_expr = parse_json_document(
            "quoted", f"struct<{', '.join(mixed_fields)}>"
        )
        records = with_column_evaluated_once(
            with_column_evaluated_once(records, "quoted", quoted_expr),
            "spelt",
            reparse_expr,
        )
    return records.selectExpr(*column_exprs, *extra_exprs)


def _group_tables_by_layout(columns: list[Row]) -> dict[Layout, list[str]]:
    layout_by_table = defaultdict(list)
    for column in sorted(columns, key=lambda row: row.column_name):
        layout_by_table[column.table_name].append(
            (column.column_name, column.stored_type, column.is_mixed)
        )
    tables_by_layout = defaultdict(list)
    for table, layout in layout_by_table.items():
        tables_by_layout[tuple(layout)].append(table)
    return tables_by_layout


def load_folder(
    landing: LandingFolder,
    tables: RawTables,
    quarantine: StoredTable,
    datasets: Iterable[str] | None = None,
) -> DataFrame:
    """Overwrite a typed table for each of `datasets`, defaulting to all datasets in the folder.

    Lines that are not JSON objects are written to `quarantine` with their file name. One scan finds
    them and infers all schemas; datasets that share a schema are then written by the same job.

    Returns one row per table and column, with its type, counts and total.
    """
    datasets = list(landing.datasets() if datasets is None else datasets)
    type_counts = materialize_as_parquet(
        count_value_types(_records(landing.read_lines(datasets)), "dataset")
    )
    profile = profile_columns(type_counts, "dataset")
    columns = collect_at_most(profile, MAX_COLUMNS, "columns in the landing folder")
    tables_by_layout = _group_tables_by_layout(
        [row for row in columns if row.column_name is not None]
    )

    def write_tables(layout: Layout) -> None:
        read_lines = LandingFolder(tables.spark, landing.path).read_lines
        if any(name == TABLE_COLUMN for name, *_ in layout):
            for table in tables_by_layout[layout]:
                tables.write_one(table, _parse_typed_rows(read_lines([table]), layout))
        else:
            table_name_expr = f"dataset AS {TABLE_COLUMN}"
            tables.write(
                _parse_typed_rows(
                    read_lines(tables_by_layout[layout]), layout, table_name_expr
                )
            )

    map_concurrently(tables.spark, write_tables, tables_by_layout)
    tables.empty(set(datasets).difference(*tables_by_layout.values()))

    malformed_counts = type_counts.filter("bad_line IS NOT NULL")
    malformed_lines = malformed_counts.selectExpr(
        "*", "explode(sequence(1, n_unreadable))"
    )
    quarantine.replace(
        malformed_lines.selectExpr(
            f"{DATASET_FILE_NAME_EXPR} AS file_name", "bad_line AS line"
        )
    )
    return profile.filter("column_name IS NOT NULL").drop("stored_type", "is_mixed")
