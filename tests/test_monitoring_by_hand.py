"""Monitoring and model report tests on small inputs with hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest
from pytest import approx

from tests.support import DAY, MORNING, NAN, table, to_sorted_tuples
from wattloom.home import Home
from wattloom.models.settings import Hyperparams
from wattloom.plans.features.queries import feature_correlations
from wattloom.plans.monitoring import queries
from wattloom.plans.monitoring.shadow import CANDIDATE_EXPERIMENT, run_shadow_test
from wattloom.plans.training.queries import run_parameter_effects
from wattloom.schema import FEATURES, PREDICTION, PRICE

LATER = MORNING + timedelta(hours=1)


def day(
    day_offset: int, price: float | None, *features: float | None, **overrides
) -> dict:
    row = {"grid_id": 1, "market_date": DAY + timedelta(day_offset), PRICE: price}
    return row | dict(zip(FEATURES, features)) | overrides


def make_logged_prediction(
    day_offset: float, prediction: float | None, *features: float | None, **overrides
) -> dict:
    timestamp = datetime(2024, 1, 1) + timedelta(day_offset)
    row = {
        "grid_id": 1,
        "prediction_date": timestamp,
        PREDICTION: prediction,
        "logged_at": MORNING,
    }
    return row | dict(zip(FEATURES, features)) | overrides


def test_error_by_run(on_rows):
    log = [
        *(
            make_logged_prediction(offset, prediction, run_id="a")
            for offset, prediction in enumerate((17, 19, 5))
        ),
        *[make_logged_prediction(0, 10, run_id="b")] * 2,
        make_logged_prediction(1, 18),
    ]
    assert on_rows(
        queries.monitor_by_run_and_month,
        prediction_log=log,
        feature_archive=[day(0, 10), day(1, 20), day(2, NAN)],
        model_runs=[{"run_id": "a", "rmse": 2.0}, {"run_id": "b", "rmse": 0.0}],
    ) == [
        ("a", DAY, 2, 3, 4, 5, 0, 2, 2.5),
        ("b", DAY, 2, 0, 0, 0, 1, 0, None),
        ("unknown", DAY, 1, -2, 2, 2, None, None, None),
    ]


def test_worst_predictions(on_rows):
    log = [make_logged_prediction(n, 11) for n in range(12)] + [
        make_logged_prediction(11, 15),
        make_logged_prediction(11, 5),
        make_logged_prediction(11, NAN),
    ]
    archive = [day(n, 10) for n in range(12)]
    assert on_rows(
        queries.worst_predictions, prediction_log=log, feature_archive=archive
    ) == [
        (1, 1, DAY + timedelta(11), 10, 5, 5, 3),
        *((1, n + 2, DAY + timedelta(n), 10, 11, 1, 1) for n in range(9)),
    ]


def test_pairwise_run_comparison(on_rows):
    log = [
        make_logged_prediction(0, 99, run_id="a"),
        *(
            make_logged_prediction(0, prediction, run_id="a", logged_at=LATER)
            for prediction in (10, 11)
        ),
        make_logged_prediction(0, 9, run_id="B"),
        make_logged_prediction(1, 17, run_id="a"),
        make_logged_prediction(1, 11, run_id="B"),
        make_logged_prediction(1, 10),
        make_logged_prediction(2, 10, run_id="alone"),
    ]
    tables = {"prediction_log": log, "feature_archive": [day(n, 10) for n in range(3)]}
    comparisons = on_rows(queries.compare_runs_on_shared_days, **tables)
    assert comparisons == [("B", "a", 2, 1, 5, 1, 0)]


def test_prediction_coverage(on_rows):
    log = [make_logged_prediction(n, None) for n in (1, 2, 2, 2, 0.5, 9)] + [
        make_logged_prediction(0, 1, grid_id=3)
    ]
    archive = [day(0, 1), day(1, None), day(2, 1), day(0, 1, grid_id=2)]
    assert on_rows(
        queries.prediction_coverage, prediction_log=log, feature_archive=archive
    ) == [
        (1, 1, 1, 1, 3, 1, 1),
        (2, 1, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, 1),
    ]


def test_training_serving_skew(on_rows):
    log = [
        make_logged_prediction(0, None, 5, None, None),
        make_logged_prediction(0, None, 2, NAN, NAN),
    ]
    archive = [day(0, None, 5, 1, NAN)]
    skew = on_rows(
        queries.training_serving_skew, prediction_log=log, feature_archive=archive
    )
    assert {row[1]: row[2:] for row in skew} == dict.fromkeys(
        FEATURES, (2, 0, 0, None)
    ) | {
        FEATURES[0]: (2, 0, 1, 3),
        FEATURES[1]: (2, 2, 0, None),
    }


def test_feature_drift(on_rows):
    # Bin edges are 1 to 9, so each bin holds 10% of the archive. All logged values fall in the first.
    archive = [day(n, None, n, 7) for n in range(1, 11)]
    log = [make_logged_prediction(0, None, value, NAN, 3) for value in (1, 1, 1, 0, -5)]
    expected_psi = (0.55 - 0.1) * math.log(5.5) + 9 * (0.05 - 0.1) * math.log(0.5)
    drift = on_rows(queries.feature_drift, prediction_log=log, feature_archive=archive)
    assert drift == [(FEATURES[0], DAY, 10, 5, approx(expected_psi))]


def test_feature_correlations(on_rows):
    archive = [day(0, 4, 1, 1, 0.1), day(1, NAN, 2, 3, 0.1), day(2, 0, 3, 2, 0.1, 8)]
    correlations = {
        row[1:3]: row[3:]
        for row in on_rows(feature_correlations, feature_archive=archive)
    }
    actual = [correlations[FEATURES[0], column] for column in (*FEATURES[1:5], PRICE)]
    assert len(correlations) == 105
    assert actual == [
        (3, approx(0.5)),
        (3, None),
        (1, None),
        (0, None),
        (2, approx(-1)),
    ]


def test_parameter_effects(on_rows):
    def make_run(
        run_id: str, mse: float, *values: str | None, started_at: datetime = LATER
    ) -> dict:
        params = [{"param_name": "rate", "param_value": value} for value in values]
        metadata = {"run_id": run_id, "experiment": "e", "started_at": started_at}
        return metadata | {"mse": mse, "params": params}

    runs = [
        make_run("a", 1, "1", started_at=MORNING),
        make_run("c", 1, "1", "1"),
        make_run("b", 1, "1", None),
        make_run("d", 5, "1", "1.0"),
        make_run("e", NAN, "1.0"),
    ]
    assert on_rows(run_parameter_effects, model_runs=runs) == [
        ("e", "rate", "1", 4, 2, 1, "b"),
        ("e", "rate", "1.0", 1, 5, 5, "d"),
    ]


def test_shadow_candidate_trains_on_unscored_days_and_scores_logged_features(
    spark, tmp_path
):
    archive = [
        day(0, 10, 0),
        day(1, 20, 1),
        day(2, 21, 0),
        day(3, 3, 1),
        day(4, NAN, 0),
    ]
    log = [make_logged_prediction(0, NAN), make_logged_prediction(2, 0, 1)]
    log += [
        make_logged_prediction(2, 22, 1, run_id="a"),
        make_logged_prediction(3, 4, 0, run_id="a"),
    ]
    home = Home(spark, str(tmp_path))
    tables = table(spark, "prediction_log", log), table(
        spark, "feature_archive", archive
    )
    report_df = run_shadow_test(*tables, home, Hyperparams(1, 1, 0.1))
    assert to_sorted_tuples(report_df) == [
        ("a", 2, 2, 1, 5, 0),
        ("unknown", 2, 1, 21, 1, 1),
    ]
    assert to_sorted_tuples(home.table("shadow_pairs").read(), "candidate_value") == [
        (10,),
        (20,),
        (20,),
    ]
    assert home.registry.best_run(CANDIDATE_EXPERIMENT).mse == 17
    with pytest.raises(LookupError):
        home.registry.best_run()
