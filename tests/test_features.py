"""Tests for daily features against hand-computed values, and for the feature table's jobs."""

from datetime import date, datetime

import pytest

from tests.support import (
    DAY,
    NAN,
    add_parquet_file,
    daily,
    hourly,
    make_hourly_body,
    make_response,
    table,
    to_sorted_tuples,
)
from wattloom import datasets
from wattloom.home import Home
from wattloom.plans.features import from_responses
from wattloom.plans.features.daily import daily_features, on_time, with_daily_aggregates
from wattloom.plans.features.incremental import refresh_features
from wattloom.plans.features.measures import GRID_MEASURES, Measure, Reduction
from wattloom.schema import MEASURES, PRICE
from wattloom.sources.inputs import read_tables


def readings(spark, hourly_rows, daily_rows=()):
    return table(spark, "hourly_readings", hourly_rows), table(
        spark, "daily_readings", daily_rows
    )


def test_measure_names_match_archive_columns():
    assert tuple(measure.name for measure in GRID_MEASURES) == MEASURES


def test_daily_aggregates_handle_missing_hours(spark):
    hourly_values = [range(1, 25), [2] * 12, [], [NAN] * 24]
    df = table(
        spark,
        "hourly_readings",
        [hourly(i, "a", values) for i, values in enumerate(hourly_values)],
    )
    actual = to_sorted_tuples(
        with_daily_aggregates(df), "reading_id", "day_sum", "day_mean", "day_over_24"
    )
    assert actual == [
        (0, 300, 12.5, 12.5),
        (1, 24, 2, 1),
        (2, 0, None, 0),
        (3, 0, None, 0),
    ]


def test_daily_features_computes_expected_measures(spark):
    hourly_rows = [
        hourly(1, datasets.AVAILABILITY, [10, None], entity_code="a"),
        hourly(2, datasets.AVAILABILITY, [20, 40], entity_code="b"),
        hourly(3, datasets.SPOT_PRICE, [48, NAN]),
        hourly(3, datasets.SPOT_PRICE, [48, NAN]),
        hourly(4, datasets.GENERATION, [7]),
        hourly(5, datasets.GENERATION, []),
        hourly(6, datasets.MAX_OFFER_PRICE, [1], market_date=date(2024, 1, 2)),
    ]
    daily_rows = [
        daily(1, datasets.INFLOW, 3.0),
        daily(2, datasets.SCARCITY_PRICE, NAN),
    ]
    (row,) = daily_features(*readings(spark, hourly_rows, daily_rows)).collect()
    assert {name: row[name] for name in MEASURES if row[name] is not None} == {
        "disponibilidad_real_daily": 35,
        PRICE: 2,
        "generacion_sistema_daily": 0,
        "aportes_energia_sistema_daily": 3,
        "emisiones_sistema_daily": 0,
        "exportaciones_sistema_daily": 0,
        "importaciones_sistema_daily": 0,
    }


def test_daily_features_accepts_custom_measures_and_validates_inputs(spark):
    hourly_df, daily_df = readings(spark, [hourly(1, "it's", [1, 3])])
    measures = [
        Measure("mean load", "it's", Reduction.HOURLY_MEAN),
        Measure("other", "absent", Reduction.VALUE, zero_fill=True),
    ]
    assert to_sorted_tuples(daily_features(hourly_df, daily_df, measures)) == [
        (1, DAY, 2, 0)
    ]
    with pytest.raises(ValueError, match="market_date, values_hour07"):
        daily_features(hourly_df.drop("market_date", "values_hour07"), daily_df)
    with pytest.raises(ValueError, match="must differ"):
        daily_features(hourly_df, daily_df, measures * 2)


def test_feature_plan_avoids_joins_and_pushes_down_filters(spark, sample_dir):
    features = daily_features(
        *read_tables(spark, sample_dir, "hourly_readings", "daily_readings")
    )
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    assert (plan.count("Exchange"), plan.count("PushedFilters: [In(dataset")) == (3, 2)


def test_on_time_cutoff_is_end_of_next_day(spark):
    timestamps = [datetime(2024, 1, 2, 23, 59, 59, 999_999), datetime(2024, 1, 3)]
    rows = [
        hourly(i, "a", [], fetched_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    assert to_sorted_tuples(
        on_time(table(spark, "hourly_readings", rows)), "reading_id"
    ) == [(0,)]


def test_refresh_updates_only_dates_in_new_files_including_late_data(spark, tmp_path):
    march = date(2024, 3, 1)
    earlier_fetch_time = datetime(2024, 1, 2)
    feature_table = Home(spark, str(tmp_path)).features
    add_parquet_file(tmp_path, "daily_readings", [])

    def append_and_refresh(
        *new_rows: dict, until: datetime | None = None
    ) -> list[tuple]:
        add_parquet_file(tmp_path, "hourly_readings", list(new_rows))
        input_dfs = read_tables(
            spark, str(tmp_path), "hourly_readings", "daily_readings"
        )
        actions = to_sorted_tuples(
            refresh_features(feature_table, *input_dfs, until=until)
        )
        assert until or to_sorted_tuples(feature_table.read()) == to_sorted_tuples(
            daily_features(*input_dfs)
        )
        return actions

    append_and_refresh(
        hourly(1, datasets.FUEL, [1], entity_code="a"),
        hourly(2, datasets.FUEL, [4], market_date=date(2023, 12, 1)),
        hourly(
            3, datasets.FUEL, [8], market_date=march, fetched_at=datetime(2024, 3, 2)
        ),
        until=datetime(2024, 3, 2),
    )
    december_files = {
        file for file in feature_table.read().inputFiles() if "=20231201/" in file
    }
    same_timestamp_row = hourly(4, datasets.FUEL, [10], entity_code="a")
    assert append_and_refresh(same_timestamp_row) == [
        (1, DAY, "updated"),
        (1, march, "inserted"),
    ]
    assert append_and_refresh(
        hourly(5, datasets.FUEL, [2], fetched_at=earlier_fetch_time)
    ) == [(1, DAY, "updated")]
    assert append_and_refresh() == []
    assert to_sorted_tuples(feature_table.read(), "comsumo_combustible_daily") == [
        (4,),
        (8,),
        (12,),
    ]
    assert december_files and december_files <= set(feature_table.read().inputFiles())


def test_refresh_treats_all_in_memory_readings_as_new(spark, tmp_path):
    feature_table = Home(spark, str(tmp_path)).features
    rows = [hourly(1, datasets.FUEL, [1]), hourly(2, datasets.FUEL, [5])]
    for snapshot in (rows[:1], rows):
        refresh_features(feature_table, *readings(spark, snapshot))
    assert to_sorted_tuples(feature_table.read(), "comsumo_combustible_daily") == [(5,)]


def test_interrupted_job_resumes_and_completed_job_restarts(
    spark, tmp_path, monkeypatch
):
    body = make_hourly_body(
        {"Hour01": 1, "Hour02": "N/D"}, {"Hour01": 1, "Hour02": "2.5"}
    )
    responses = table(spark, "api_responses", [make_response(1, body)])
    home = Home(spark, str(tmp_path))

    def interrupt(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(from_responses, "load_folder", interrupt)
        from_responses.features_from_responses(responses, home)
    monkeypatch.setattr(from_responses, "land_series", interrupt)
    features = from_responses.features_from_responses(responses, home)
    assert to_sorted_tuples(
        features, "market_date", "generacion_sistema_daily", PRICE
    ) == [(DAY, 4.5, None)]
    with pytest.raises(InterruptedError):
        from_responses.features_from_responses(responses, home)
