"""Tests for column expressions against hand-computed values."""

import math

import pytest
from wattloom.functions.documents import parse_json_document
from wattloom.functions.hours import hour_start
from wattloom.functions.sql import constant_literal, literal, is_in
from wattloom.functions.values import decimal_value, format_decimal, parse_iso_date
from wattloom.sources.inputs import create_local_dataframe


def apply(spark, expression: str, texts) -> dict:
    df = create_local_dataframe(
        spark, ({"text": text} for text in texts), "text string"
    )
    return dict(df.selectExpr("text", expression).collect())


def test_decimal_value_parses_only_decimal_strings(spark):
    valid_cases = {"1.5": 1.5, "007": 7.0, "-.5": -0.5, "5.": 5.0, "+1e3": 1000.0}
    invalid_inputs = [
        "",
        "N/D",
        "2F",
        "1d",
        "0x1p3",
        "12,5",
        " 1",
        "1\n",
        "NaN",
        "Infinity",
        "٣",
        "e3",
    ]
    actual = apply(spark, decimal_value("text"), [*valid_cases, *invalid_inputs, None])
    assert actual == valid_cases | dict.fromkeys([*invalid_inputs, None])


def test_decimal_value_rejects_long_invalid_input_in_linear_time(spark):
    assert list(
        apply(spark, decimal_value("text"), ["1" * 500_000 + "x"]).values()
    ) == [None]


def test_parse_iso_date_accepts_only_complete_valid_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2010",
        "2024-1-1",
        "2024-01-01T00:00",
        "0000-01-01",
        "20240101",
        "",
    ]
    actual = apply(
        spark,
        f"CAST({parse_iso_date('text')} AS string)",
        ["2024-02-29", *invalid_inputs],
    )
    assert actual == {"2024-02-29": "2024-02-29"} | dict.fromkeys(invalid_inputs)


def test_parse_json_document_requires_single_standard_json_value(spark):
    # Synthetic, deliberately malformed JSON.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1} x',
        '{"a": 1},2',
        "",
    ]
    invalid_inputs += [
        '{"a": 1}]',
        '{"a": 1},0] x',
        '{"a": 1}{"a": 2}',
        '{"A": 1}',
        None,
    ]
    actual = apply(
        spark,
        parse_json_document("text", "int", ".a"),
        [' {"a": 1}\n', *invalid_inputs],
    )
    assert actual == {' {"a": 1}\n': 1} | dict.fromkeys(invalid_inputs)


def test_sql_literals_preserve_special_characters(spark):
    text = 'it\'s \\n "${env:HOME}" `x` ñ\n'
    df = spark.range(1).selectExpr(
        literal(text),
        constant_literal([text], "array<string>"),
        is_in(literal(text), []),
    )
    assert tuple(df.first()) == (text, [text], False)


def test_hour_start_ignores_daylight_saving(spark):
    expressions = (
        f"string({hour_start('DATE' + repr('2023-09-03'), hour)})"
        for hour in ("1", "24")
    )
    row = spark.range(1).selectExpr(*expressions).first()
    assert tuple(row) == ("2023-09-03 00:00:00", "2023-09-03 23:00:00")


def test_format_decimal_omits_thousands_separator_and_preserves_null(spark):
    expressions = (
        format_decimal(number, 2) for number in ("12345.6D", "CAST(NULL AS double)")
    )
    assert tuple(spark.range(1).selectExpr(*expressions).first()) == ("12345.60", None)
