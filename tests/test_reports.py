"""Quality, market and monitoring report tests: skew, approximations and logic SQL cannot express."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    daily,
    hourly,
    run_sql,
    table,
    to_sorted_tuples,
)
from wattloom import datasets
from wattloom.definitions import sql_definitions
from wattloom.plans.market.load_shapes import cluster_load_shapes
from wattloom.plans.market.prices import merit_order, find_scarcity_episodes
from wattloom.plans.market.queries import cluster_load_profiles
from wattloom.plans.monitoring.accuracy import compare_runs_pairwise, overall_error
from wattloom.plans.monitoring.queries import (
    actual_vs_predicted,
    approx_error_quantiles,
)
from wattloom.plans.quality import checks
from wattloom.plans.quality.checks import outliers, restatements
from wattloom.plans.quality.gaps import find_date_gaps
from wattloom.plans.quality.profiles import (
    estimate_distinct_coverage,
    estimate_hourly_quantiles,
)
from wattloom.plans.quality.queries import (
    approx_distinct_coverage,
    approx_reading_quantiles,
)
from wattloom.schema import HOURS, PREDICTION, PRICE
from wattloom.sources.inputs import read_table, read_tables

DEFINITIONS = sql_definitions()


def assert_approx_quantile(
    estimate: float, sorted_values, quantile: float, rank_error: float
) -> None:
    n = len(sorted_values)
    low = max(1, math.floor((quantile - rank_error) * n))
    high = min(n, math.ceil((quantile + rank_error) * n))
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (restatements, "restatement_history"),
        (merit_order, "marginal_plant_by_hour"),
        (outliers, "flag_reading_outliers"),
    ],
)
def test_large_group_path_matches_reference_sql(spark, rough_dir, report, name):
    result_df = report(
        read_table(spark, rough_dir, "hourly_readings"), max_group_rows=1
    )
    assert_same_rows(result_df.toArrow(), run_sql(DEFINITIONS[name], rough_dir))


def test_outlier_plan_has_one_shuffle_and_no_joins(spark, tiny_dir):
    outliers_df = outliers(read_table(spark, tiny_dir, "hourly_readings"))
    plan = outliers_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_only_long_series_use_two_pass_quantiles(spark, monkeypatch):
    binned_datasets = []
    original_quantiles = checks.exact_quantiles

    def spy_exact_quantiles(df, *args, **kwargs):
        binned_datasets.extend(to_sorted_tuples(df, "dataset"))
        return original_quantiles(df, *args, **kwargs)

    monkeypatch.setattr(checks, "exact_quantiles", spy_exact_quantiles)
    readings = [
        hourly(n, "long", [-1], market_date=DAY + timedelta(n)) for n in range(3)
    ]
    readings_df = table(spark, "hourly_readings", [*readings, hourly(3, "short", [-1])])
    assert to_sorted_tuples(outliers(readings_df, max_group_rows=2), "dataset") == [
        ("long",)
    ] * 3 + [("short",)]
    assert binned_datasets == [("long",)] * 3


def test_salted_run_comparison_matches_reference_sql(spark, rough_dir):
    tables = read_tables(spark, rough_dir, "prediction_log", "feature_archive")
    expected = run_sql(DEFINITIONS["compare_runs_on_shared_days"], rough_dir)
    assert_same_rows(
        compare_runs_pairwise(*tables, runs_per_task=2).toArrow(), expected
    )


def test_finds_gaps_anywhere_in_long_series(spark):
    missing_offsets = {5, 63, 64, 127, *range(190, 330), 400}
    start = date(1970, 1, 1) - timedelta(128)
    days = [start + timedelta(n) for n in range(520) if n not in missing_offsets]
    daily_df = table(
        spark, "daily_readings", [daily(0, "a", None, market_date=day) for day in days]
    )
    gaps_df = find_date_gaps(table(spark, "hourly_readings", []), daily_df)
    expected = [(5, 1, 1), (63, 2, 1), (127, 1, 1), (190, 140, 5), (400, 1, 1)]
    assert to_sorted_tuples(gaps_df, "gap_start", "n_days", "n_calls") == [
        (start + timedelta(offset), *counts) for offset, *counts in expected
    ]


def test_scarcity_episode_spans_year_boundary(spark):
    year_end = date(2023, 12, 31)
    spot_prices = [
        hourly(1, datasets.SPOT_PRICE, [10] * 22 + [11, 12], market_date=year_end),
        hourly(2, datasets.SPOT_PRICE, [25, None, 21]),
    ]
    scarcity_prices = [
        daily(1, datasets.SCARCITY_PRICE, 10.0, market_date=year_end),
        daily(2, datasets.SCARCITY_PRICE, 20.0),
    ]
    episodes_df = find_scarcity_episodes(
        table(spark, "hourly_readings", spot_prices),
        table(spark, "daily_readings", scarcity_prices),
    )
    assert to_sorted_tuples(episodes_df) == [
        (1, datetime(2023, 12, 31, 22), datetime(2024, 1, 1, 1), 3, 25, 8),
        (1, datetime(2024, 1, 1, 2), datetime(2024, 1, 1, 3), 1, 21, 1),
    ]


def test_overall_error_returns_one_row_for_empty_log(spark):
    report_df = overall_error(
        table(spark, "prediction_log", []), table(spark, "feature_archive", [])
    )
    assert to_sorted_tuples(report_df) == [(0, 0, 0, None, None, None, None, None)]


def test_predictions_are_sorted_by_date(spark, rough_dir):
    days = [row.market_date for row in actual_vs_predicted(spark, rough_dir).collect()]
    assert days == sorted(days)


def test_reading_quantiles_are_within_rank_error(spark, rough_dir):
    groups_sql = f"""SELECT dataset, hour(hour_start) + 1 AS hour_no, list_sort(list(hour_value)) AS v
                 FROM ({DEFINITIONS["unpivot_hourly_readings"]}) GROUP BY ALL"""
    values_by_group = {
        (g["dataset"], g["hour_no"]): g["v"]
        for g in run_sql(groups_sql, rough_dir).to_pylist()
    }
    actual = approx_reading_quantiles(spark, rough_dir).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row.dataset, row.hour_no]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percent in (1, 50, 95, 99):
            assert_approx_quantile(row[f"p{percent:02}"], values, percent / 100, 0.001)


def test_sketches_stay_within_error_bounds_after_compression(spark):
    n = 150_000
    df = spark.range(n).selectExpr(
        "id AS reading_id",
        "id div 3 AS grid_id",
        "'a' AS dataset",
        "'x' AS entity_code",
        f"date_add(DATE'{DAY}', int(id % 3) * 31) AS market_date",
        f"TIMESTAMP_NTZ'{DAY}' AS fetched_at",
        f"double(id) AS {HOURS[0]}",
        *(f"double(NULL) AS {hour}" for hour in HOURS[1:]),
    )
    (quantiles_row,) = estimate_hourly_quantiles(df).collect()
    for percent in (1, 50, 95, 99):
        assert_approx_quantile(
            quantiles_row[f"p{percent:02}"], range(n), percent / 100, 0.001
        )
    overall = estimate_distinct_coverage(df, df).filter("period_label = 'all'").first()
    assert tuple(overall)[2:] == (
        2 * n,
        pytest.approx(n / 3, rel=0.05),
        pytest.approx(n, rel=0.05),
    )


def test_approx_distinct_counts_are_within_tolerance(spark, rough_dir):
    counts_sql = """
        SELECT dataset, period_label, count(*), count(DISTINCT (grid_id, entity_code)),
               count(DISTINCT (grid_id, entity_code, market_date))
        FROM (SELECT *, unnest([strftime(market_date, '%Y-%m'), 'all']) AS period_label
              FROM (FROM hourly_readings UNION ALL BY NAME FROM daily_readings))
        GROUP BY ALL"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(counts_sql, rough_dir).to_pylist()
    )
    actual = to_sorted_tuples(approx_distinct_coverage(spark, rough_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_error_quantiles_are_within_rank_error(spark, rough_dir):
    errors_sql = f"""
        SELECT coalesce(run_id, 'unknown') AS run, list_sort(list(abs({PREDICTION} - {PRICE}))) AS v
        FROM prediction_log l JOIN feature_archive a
          ON l.grid_id = a.grid_id AND prediction_date = market_date::TIMESTAMP
        WHERE NOT isnan({PREDICTION} - {PRICE}) GROUP BY ALL"""
    errors_by_run = {
        row["run"]: row["v"] for row in run_sql(errors_sql, rough_dir).to_pylist()
    }
    actual = approx_error_quantiles(spark, rough_dir).collect()
    assert len(actual) == len(errors_by_run)
    for row in actual:
        assert (row.n_pairs, row.max_error) == (
            len(errors_by_run[row.run_id]),
            errors_by_run[row.run_id][-1],
        )
        for percent in (50, 90, 99):
            assert_approx_quantile(
                row[f"p{percent}"], errors_by_run[row.run_id], percent / 100, 0.005
            )


def test_load_clusters_converge_with_correct_centroid_distances(spark, rough_dir):
    daily_loads_sql = f"""
        SELECT grid_id, entity_code, hour_start::DATE AS day, list(hour_value ORDER BY hour_start) v
        FROM ({DEFINITIONS["unpivot_hourly_readings"]}) WHERE dataset = 'dema_real_agente'
        GROUP BY ALL HAVING count(*) = 24 AND min(hour_value) >= 0 AND sum(hour_value) > 0
        ORDER BY ALL"""
    loads = np.array(run_sql(daily_loads_sql, rough_dir)["v"].to_pylist())
    profiles = loads / loads.sum(axis=1, keepdims=True)
    actual = to_sorted_tuples(cluster_load_profiles(spark, rough_dir))
    *_, totals, labels, distances = map(np.array, zip(*actual))

    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert totals == pytest.approx(loads.sum(axis=1))
    assert distances**2 == pytest.approx(
        squared_distances[np.arange(len(loads)), labels]
    )
    assert squared_distances.min(axis=1).sum() > 0.99 * np.square(distances).sum()


@pytest.mark.parametrize("n_shapes", [0, 1, 3, 5])
def test_clustering_separates_rare_shapes_and_groups_identical_shapes(spark, n_shapes):
    shapes = [[1] * 23 + [2 + i] for i in range(n_shapes)]
    scaled_loads = [
        [value * 2**exponent for value in shape]
        for shape in shapes[:1]
        for exponent in range(300)
    ]
    rows = [
        hourly(i, datasets.COMPANY_DEMAND, list(map(float, load)), entity_code=str(i))
        for i, load in enumerate(scaled_loads + shapes[1:])
    ]
    assignments_df, centroids_df = cluster_load_shapes(
        table(spark, "hourly_readings", rows)
    )
    assert assignments_df.count() == len(rows)
    assert to_sorted_tuples(centroids_df, "cluster_no") == [
        (label,) for label in range(min(n_shapes, 4))
    ]
    scaled_load_clusters = set(
        to_sorted_tuples(assignments_df.filter("int(entity_code) < 300"), "cluster_no")
    )
    assert len(scaled_load_clusters) == min(n_shapes, 1)


@pytest.mark.parametrize("n_days", [1, 2, 3])
def test_fewer_days_than_clusters_yields_singleton_clusters(spark, n_days):
    loads = np.random.default_rng(n_days).uniform(1, 100, (n_days, 24)).tolist()
    rows = [
        hourly(n, datasets.COMPANY_DEMAND, load, grid_id=n)
        for n, load in enumerate(loads)
    ]
    assignments_df, _ = cluster_load_shapes(table(spark, "hourly_readings", rows))
    assert to_sorted_tuples(assignments_df, "cluster_no", "distance") == [
        (label, 0) for label in range(n_days)
    ]
