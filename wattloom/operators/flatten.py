"""Flattening JSON records whose schema is not known in advance.

Each record has a `fields` array of (key, variant value). Nested objects are flattened to any depth,
with their keys joined by a separator; arrays are left intact.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from wattloom.functions.documents import flatten_objects, try_cast_variant
from wattloom.functions.sql import constant_literal, to_aliased_columns
from wattloom.session import checkpoint_to_shared_dir, collect_at_most

LEVELS_PER_PASS = 3
# Maximum number of columns that one job may infer across all datasets.
MAX_COLUMNS = 500_000


def _flatten_records(
    records_df: DataFrame, separator: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Flatten the records, apply `transform` and return the checkpointed result.

    SQL expressions cannot recurse, so each pass flattens a few levels. The output of `transform`
    must include a `nested` flag indicating whether objects remain. Typical records need one pass;
    deeper ones are processed until fully flattened.
    """
    flatten_expr = flatten_objects("fields", separator, LEVELS_PER_PASS)
    while True:
        records_df = records_df.selectExpr(
            "* EXCEPT (fields)", f"{flatten_expr} AS fields"
        )
        result_df = checkpoint_to_shared_dir(transform(records_df))
        if not result_df.selectExpr("bool_or(nested)").first()[0]:
            return result_df.drop("nested")
        records_df = checkpoint_to_shared_dir(records_df)


def count_column_values(
    records_df: DataFrame, group_cols: Sequence[str], separator: str
) -> DataFrame:
    """Count values per group and flattened column, including columns that are always null.

    `n_rows` counts the group's records; `n_filled` counts those with a value other than null or ''.
    """

    def count_fields(flat_df: DataFrame) -> DataFrame:
        cells_df = flat_df.selectExpr(
            *group_cols, "posexplode_outer(fields) AS (position, field)"
        )
        return cells_df.groupBy(
            *group_cols, *to_aliased_columns(column_name="field.key")
        ).agg(
            *to_aliased_columns(
                n_opened="count_if(coalesce(position, 0) = 0)",
                n_filled=f"count_if({try_cast_variant('field.value', 'string')} != '')",
                nested="bool_or(field.nested)",
            )
        )

    n_rows_expr = f"sum(n_opened) OVER (PARTITION BY {', '.join(group_cols)}) AS n_rows"
    return (
        _flatten_records(records_df, separator, count_fields)
        .selectExpr(*group_cols, "column_name", n_rows_expr, "n_filled")
        .filter("column_name IS NOT NULL")
    )


def render_json_lines(
    records_df: DataFrame, keep_cols: Sequence[str], separator: str
) -> DataFrame:
    """Serialise each record as a flat JSON `line`, along with its field `names`.

    Each record must have at least one field. If multiple fields flatten to the same name, the first
    is kept; fields within an object are ordered by name.
    """

    def render(flat_df: DataFrame) -> DataFrame:
        first_values_expr = "transform(names, name -> fields[int(array_position(fields.key, name)) - 1].value)"
        values_expr = (
            f"if(size(names) = size(fields), fields.value, {first_values_expr})"
        )
        return flat_df.selectExpr(
            "*", "array_distinct(fields.key) AS names"
        ).selectExpr(
            *keep_cols,
            "names",
            f"to_json(map_from_arrays(names, {values_expr})) AS line",
            "array_contains(fields.nested, true) AS nested",
        )

    return _flatten_records(records_df, separator, render)


def collect_field_names(
    lines_df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, set[str]]:
    """Collect each group's distinct field names, raising if the total exceeds `MAX_COLUMNS`."""
    names_df = (
        lines_df.select(*group_cols, "names")
        .distinct()
        .selectExpr(*group_cols, "explode(names)")
    )
    names_by_group = defaultdict(set)
    for *key, name in collect_at_most(names_df.distinct(), MAX_COLUMNS, "field names"):
        names_by_group[tuple(key)].add(name)
    return dict(names_by_group)


def pad_missing_fields(
    lines_df: DataFrame, group_col: str, names_by_group: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Align each JSON line with its group's schema by adding missing fields as null."""
    sorted_names = {group: sorted(names) for group, names in names_by_group.items()}
    expected_names = f"{constant_literal(sorted_names, 'map<string, array<string>>')}[string({group_col})]"
    missing_entries = f"transform(array_except({expected_names}, names), name -> struct(name, string(NULL)))"
    nulls_json = f"to_json(map_from_entries({missing_entries}))"
    padded_line = f"left(line, length(line) - 1) || ',' || substr({nulls_json}, 2)"
    return lines_df.selectExpr(
        "* EXCEPT (names, line)",
        f"if(size(names) = size({expected_names}), line, {padded_line}) AS line",
    )
