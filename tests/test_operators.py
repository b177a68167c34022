"""Tests comparing the general-purpose operators with brute-force reference results."""

import json
import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import DAY, NAN, to_sorted_tuples
from wattloom.functions.documents import object_fields
from wattloom.operators.align import outer_join
from wattloom.operators.calendar import split_range_into_chunks, explode_range_to_months
from wattloom.operators.columns import columns_with_prefix, fill_zero, nan_to_null
from wattloom.operators.flatten import (
    count_column_values,
    collect_field_names,
    pad_missing_fields,
    render_json_lines,
)
from wattloom.operators.quantiles import exact_quantiles, compute_small_group_quantiles
from wattloom.operators.running import has_large_group, with_running_total
from wattloom.operators.smoothing import apply_exponential_smoothing
from wattloom.operators.windows import with_trailing_aggregates
from wattloom.sources.inputs import create_local_dataframe


def make_df(spark, schema: str, rows):
    column_names = [column.split()[0].strip("`") for column in schema.split(", ")]
    return create_local_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def test_columns_with_prefix_is_case_insensitive(spark):
    df = make_df(spark, "values_hour02 double, Date date, Values_Hour01 double", [])
    assert columns_with_prefix(df) == ["Values_Hour01", "values_hour02"]


def test_fill_zero_ignores_missing_and_unlisted_columns(spark):
    df = make_df(spark, "a double, b double", [(NAN, None), (None, None), (2.0, None)])
    assert to_sorted_tuples(fill_zero(df, ["a", "unknown"])) == [
        (0, None),
        (0, None),
        (2, None),
    ]
    assert fill_zero(df, ["unknown"]).filter("b IS NULL").count() == 3


def test_nan_to_null_handles_dotted_column_names(spark):
    df = make_df(spark, "`a.b` double, text string", [(NAN, "NaN")])
    assert to_sorted_tuples(nan_to_null(df)) == [(None, "NaN")]


def test_outer_join_fans_out_duplicate_keys_and_keeps_unmatched_rows(spark):
    left_df = make_df(spark, "day int, a int", [(1, 1), (1, 2), (2, 3)])
    right_df = make_df(spark, "day int, b int", [(1, 1), (1, 2), (1, 3), (3, 4)])
    counts_by_day = Counter(
        day for day, *_ in outer_join(left_df, right_df, ["day"]).collect()
    )
    assert counts_by_day == {1: 6, 2: 1, 3: 1}


def test_range_explodes_to_months_from_january_through_end_month(spark):
    ranges = [
        (date(2010, 7, 9), date(2024, 4, 15)),
        (DAY, date(2023, 1, 1)),
        (None, DAY),
    ]
    months_df = explode_range_to_months(
        make_df(spark, "start_date date, end_date date", ranges)
    )
    month_bounds = dict(to_sorted_tuples(months_df, "month_start", "month_end"))
    assert len(month_bounds) == months_df.count() == 172
    assert (min(month_bounds), month_bounds[date(2024, 2, 1)]) == (
        date(2010, 1, 1),
        date(2024, 2, 29),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    spans=st.lists(
        st.tuples(st.dates(date(1960, 1, 1), DAY), st.integers(-2, 800)),
        min_size=5,
        max_size=30,
    ),
    size=st.sampled_from([1, 30, 366]),
)
def test_chunks_cover_each_day_in_range_exactly_once(spark, spans, size):
    ranges = [
        (i, start, start + timedelta(days)) for i, (start, days) in enumerate(spans)
    ]
    df = make_df(spark, "id int, start_date date, end_date date", ranges)
    chunks_df = split_range_into_chunks(df, str(size))
    expected = [
        (
            i,
            offset // size,
            *(start + timedelta(n) for n in (offset, min(offset + size - 1, days))),
        )
        for i, (start, days) in enumerate(spans)
        for offset in range(0, days + 1, size)
    ]
    assert (
        to_sorted_tuples(chunks_df, "id", "chunk_no", "chunk_start", "chunk_end")
        == expected
    )


@pytest.mark.parametrize("split_groups", [False, True])
def test_running_total_with_skewed_key(spark, split_groups):
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 40) AS key", "id % 7 AS x"
    )
    expected = []
    for key in range(40):
        ids = [n for n in range(3_000) if (0 if n % 3 == 0 else n % 40) == key]
        expected += zip(ids, accumulate(n % 7 for n in ids))
    totals_df = with_running_total(df, ["key"], ["id"], "x", "total", split_groups)
    assert totals_df.columns == ["id", "key", "x", "total"]
    assert to_sorted_tuples(totals_df, "id", "total") == sorted(expected)
    assert has_large_group(df, ["key"], 1_000) and not has_large_group(
        df, ["key"], 2_000
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)
        ],
        "narrow": [1e9 + rng.random() for _ in range(400)],
        "repeats": [0.0] * 57 + [-0.0, 5e-324, math.inf],
        "single": [-4.0],
    }
    rows = [(key, [value, None]) for key, values in groups.items() for value in values]
    percentiles = [1, 10, 50, 95, 100]
    df = make_df(spark, "key string, v array<double>", rows)
    result_df = exact_quantiles(df, ["key"], "v", percentiles, bin_width=0.05)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        compute_small_group_quantiles(df, ["key"], "v", percentiles)
    )
    assert to_sorted_tuples(result_df) == sorted(
        (
            key,
            len(values),
            [sorted(values)[-(-p * len(values) // 100) - 1] for p in percentiles],
        )
        for key, values in groups.items()
    )


def test_trailing_windows_cross_block_boundaries(spark):
    rng = random.Random(2)
    values = {date(1968, 1, 1) + timedelta(n): n for n in rng.sample(range(2_000), 900)}
    df = make_df(
        spark, "key int, day date, x int", [(1, *entry) for entry in values.items()]
    )
    result_df = with_trailing_aggregates(
        df, ["key"], "day", total=("sum(x)", 30, 0), lag=("max(x)", 7, 7)
    )
    assert to_sorted_tuples(result_df, "day", "total", "lag") == [
        (
            day,
            sum(values.get(day - timedelta(n), 0) for n in range(31)),
            values.get(day - timedelta(7)),
        )
        for day in sorted(values)
    ]


def test_smoothing_breaks_ties_by_smallest_alpha(spark):
    series_by_key = {
        "one": [3.0],
        "two": [3.0, 9.0],
        "flat": [0.1] * 5,
        "rising": [1.0, 2.0, 3.0],
    }
    rows = [
        (key, DAY + timedelta(200 * i), value)
        for key, values in series_by_key.items()
        for i, value in enumerate(values)
    ]
    df = make_df(spark, "key string, day date, x double", rows)
    result_df = apply_exponential_smoothing(df, "key", "day", "x", alphas=[0.1, 0.5])
    assert dict(to_sorted_tuples(result_df, "key", "alpha")) == dict.fromkeys(
        series_by_key, 0.1
    ) | {"rising": 0.5}
    rising_rows = to_sorted_tuples(
        result_df.filter("key = 'rising'"), "x", "forecast", "smoothed_level"
    )
    assert rising_rows == [(1, None, 1), (2, 1, 1.5), (3, 1.5, 2.25)]


def _records(spark, *documents):
    df = make_df(
        spark, "series int, text string", [(1, json.dumps(d)) for d in documents]
    )
    return df.selectExpr("series", f"{object_fields('parse_json(text)')} AS fields")


def test_records_are_flattened_to_any_depth_and_unioned_by_name(spark):
    nested = 7
    for _ in range(14):
        nested = {"n": nested}
    records_df = _records(
        spark,
        nested,
        {"a": {"b": "first"}, "a_b": "second", 'q"': '{"x": 1}', "list": [{"x": 1}]},
    )
    rendered_df = render_json_lines(records_df, ["series"], "_")
    fields_by_series = {"1": collect_field_names(rendered_df, ["series"])[(1,)]}
    lines = [
        json.loads(row.line)
        for row in pad_missing_fields(rendered_df, "series", fields_by_series).collect()
    ]
    null_record = dict.fromkeys(["_".join("n" * 14), "a_b", 'q"', "list"])
    assert len(lines) == 2
    assert null_record | {"_".join("n" * 14): 7} in lines
    assert null_record | {"a_b": "first", 'q"': '{"x": 1}', "list": [{"x": 1}]} in lines


def test_column_counts_include_null_or_empty_columns(spark):
    records_df = _records(spark, {"a": None, "b": {"c": ""}}, {"b": {"c": 0}}, {})
    assert to_sorted_tuples(count_column_values(records_df, ["series"], ".")) == [
        (1, "a", 3, 0),
        (1, "b.c", 3, 1),
    ]
