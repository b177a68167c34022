"""Tests for loading landing zone files and upserting late-arriving and corrected rows."""

from datetime import date, timedelta

from tests.support import DAY, MORNING, daily, hourly, table, to_sorted_tuples
from wattloom.home import PERIOD_CONFIG_KEY, Home
from wattloom.plans.loading.known_series import (
    DAILY_LAYOUT,
    filter_invalid_lines,
    parse_lines,
)
from wattloom.plans.loading.merging import upsert_readings, merge_restated_readings
from wattloom.plans.loading.raw_folder import load_folder
from wattloom.sources.catalog import builtin_catalog


def test_load_folder_infers_schema_and_overwrites_on_reload(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "old").mkdir(parents=True)
    for ignored_file in ("old/a.json", "B.JSON", "c.json.tmp"):
        (landing_dir / ignored_file).write_text('{"x": 1}\n')
    (landing_dir / "gone.json").write_text('{"x": 1}\n')
    # The third line is deliberately truncated.
    (landing_dir / "plants.json").write_text(
        '{"Date": "2024-01-01", "V.n": "1.5", "Code": "2F", "code": "007", "Note": null}\r\n\n'
        '{"Date": "2024-01-0\n'
        '{"Date": "", "V.n": 2, "Code": "1d", "code": "", "Late": 9007199254740993}\n'
    )
    home = Home(spark, str(tmp_path))
    load_folder(home.landing, home.raw, home.unreadable_lines)
    plants = home.raw.read(["plants"])["plants"]
    assert home.raw.names() == ["gone", "plants"]
    expected_types = {
        "Date": "date",
        "V.n": "double",
        "Code": "string",
        "code": "bigint",
    }
    assert dict(plants.dtypes) == expected_types | {"Late": "bigint", "Note": "string"}
    assert plants.columns == sorted(plants.columns)
    assert to_sorted_tuples(plants) == [
        ("1d", None, 2**53 + 1, None, 2, None),
        ("2F", DAY, None, None, 1.5, 7),
    ]
    assert to_sorted_tuples(home.unreadable_lines.read()) == [
        ("plants.json", '{"Date": "2024-01-0')
    ]

    (landing_dir / "plants.json").write_text('{"Other": "x"}\n')
    (landing_dir / "gone.json").write_text("")
    load_folder(home.landing, home.raw, home.unreadable_lines)
    assert to_sorted_tuples(home.sql("SELECT * FROM plants")) == [("x",)]
    assert (
        home.sql("SELECT * FROM gone").isEmpty()
        and home.unreadable_lines.read().isEmpty()
    )


def test_load_folder_handles_special_names_and_preserves_raw_text(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    json_literals = [
        "1.50",
        "12e3",
        "120.0",
        "-0",
        '"N/D"',
        r'"say \"7\\"',
        "[1,2]",
        "true",
    ]
    lines = (f'{{"n": {n}, "a 1": {value}}}' for n, value in enumerate(json_literals))
    files = {"_x": '{"a": 1}', ".y": '{"a": 2}', "z 5%": '{"raw_table": "own"}'}
    files["mixed"] = "\n".join(lines)
    for name, text in files.items():
        (tmp_path / "landing" / f"{name}.json").write_text(text)
    home = Home(spark, str(tmp_path))
    load_folder(home.landing, home.raw, home.unreadable_lines)
    rows_by_table = {name: df.collect() for name, df in home.raw.read(files).items()}
    texts = [
        text for text, _ in sorted(rows_by_table.pop("mixed"), key=lambda row: row.n)
    ]
    assert texts == ["1.50", "12e3", "120.0", "-0", "N/D", 'say "7\\', "[1,2]", "true"]
    assert rows_by_table == {"_x": [(1,)], ".y": [(2,)], "z 5%": [("own",)]}


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    later_fetch_time = MORNING + timedelta(days=9)
    batches = [
        [hourly(5, "a", [1.0]), hourly(6, "a", [2.0], market_date=date(2024, 2, 1))],
        [
            hourly(2, "a", [], fetched_at=later_fetch_time),
            hourly(1, "a", [3.0], fetched_at=later_fetch_time),
        ],
    ]
    for name, order in {"forward": [0, 1], "backward": [1, 0, 0]}.items():
        target_table = Home(spark, str(tmp_path)).table(name, dated_by="market_date")
        for i in order:
            upsert_readings(target_table, table(spark, "hourly_readings", batches[i]))
        assert to_sorted_tuples(target_table.read(), "reading_id", "values_hour01") == [
            (2, None),
            (6, 2),
        ]


def test_partition_granularity_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(PERIOD_CONFIG_KEY, "day")
    target_table = Home(session, str(tmp_path)).table(
        "readings", dated_by="market_date"
    )
    rows = [hourly(n, "a", [], market_date=DAY + timedelta(n)) for n in range(9)]
    upsert_readings(target_table, table(session, "hourly_readings", rows))
    assert len({file.split("/")[-2] for file in target_table.read().inputFiles()}) == 9


def test_single_row_upsert_does_not_rewrite_entire_month(spark, tmp_path):
    target_table = Home(spark, str(tmp_path)).table("readings", dated_by="market_date")
    january_rows = [
        hourly(n, "a", [], market_date=DAY + timedelta(n)) for n in range(31)
    ]
    upsert_readings(target_table, table(spark, "hourly_readings", january_rows))
    files_before = set(target_table.read().inputFiles())
    upsert_readings(
        target_table, table(spark, "hourly_readings", [hourly(31, "a", [1.0])])
    )
    written_df = spark.read.parquet(
        *set(target_table.read().inputFiles()) - files_before
    )
    assert to_sorted_tuples(written_df, "reading_id") == [(31,)]
    assert to_sorted_tuples(target_table.read(), "reading_id") == [
        (n,) for n in range(1, 32)
    ]


def test_merge_keeps_latest_line_even_when_value_is_null(spark):
    # The last two lines are deliberately invalid.
    texts = [
        '{"grid_id": 1, "Code": "Sistema", "Date": "2024-01-01", "Value": 5}',
        '{"grid_id": 1, "Code": "Sistema", "Date": "2024-01-01", "Value": "N/D"}',
        '{"grid_id": 2, "Code": "Sistema", "Date": "2024-01-01", "Value": "6"}',
        '{"grid_id": "3", "Code": "Sistema", "Date": "2024-01-01", "Value": 7}',
        '{"grid_id": 3, "Co',
    ]
    lines = [
        {"line_id": i, "file_path": "precio_escasez.json", "line_text": text}
        for i, text in enumerate(texts)
    ]
    parsed_df = parse_lines(
        table(spark, "landed_lines", lines), builtin_catalog(spark), DAILY_LAYOUT
    )
    existing_rows = [
        daily(900 + grid, "precio_escasez", 1.0, grid_id=grid) for grid in (1, 3)
    ]
    merged_df = merge_restated_readings(
        table(spark, "daily_readings", existing_rows), parsed_df
    )
    expected = [(1, None, "replaced"), (2, 6, "inserted"), (3, 1, "kept")]
    assert (
        to_sorted_tuples(merged_df, "grid_id", "daily_value", "merge_action")
        == expected
    )
    assert to_sorted_tuples(filter_invalid_lines(parsed_df), "line_id", "reason") == [
        (3, "bad_key"),
        (4, "malformed"),
    ]
    remerged_df = merge_restated_readings(merged_df, parsed_df)
    assert to_sorted_tuples(remerged_df, "grid_id", "daily_value") == to_sorted_tuples(
        merged_df, "grid_id", "daily_value"
    )
