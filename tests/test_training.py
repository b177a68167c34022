"""Tests for price model training, tuning and diagnostics."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import table, to_sorted_tuples
from wattloom.home import Home
from wattloom.models.boosting import (
    evaluate,
    fit,
    split_holdout,
    filter_labelled,
    predict,
)
from wattloom.models.ridge import fit_ridge
from wattloom.models.settings import FULL_GRID, ProblemSpec, Hyperparams
from wattloom.plans.training import queries
from wattloom.plans.training.explain import explain_estimates
from wattloom.plans.training.per_grid import fit_grid, load_grid_model, train_per_grid
from wattloom.plans.training.studies import (
    compute_learning_curve,
    run_next_day_backtest,
    compute_permutation_importance,
)
from wattloom.schema import FEATURES, GRID_DAY_KEY, MEASURES, PRICE
from wattloom.sources.inputs import read_table

SMALL_HYPERPARAMS = Hyperparams(2, 3, 0.5)


@pytest.fixture(scope="module")
def split(archive):
    return split_holdout(archive)


@pytest.fixture(scope="module")
def model(split):
    return fit(split.train, SMALL_HYPERPARAMS)


def test_settings_are_validated():
    assert len(set(FULL_GRID)) == 576
    with pytest.raises(ValueError, match="shares"):
        Hyperparams(10, 3, 0.1, subsample=0)
    with pytest.raises(ValueError, match="cannot also be a feature"):
        ProblemSpec(label=FEATURES[0])


def test_model_is_independent_of_holdout_rows_and_partitioning(archive, split, model):
    corrupted_test_df = split.test.selectExpr(
        *GRID_DAY_KEY, *(f"1e12 AS {name}" for name in MEASURES)
    )
    modified_df = (
        split.train.select(*archive.columns).union(corrupted_test_df).repartition(5)
    )
    retrained_model = fit(split_holdout(modified_df).train, SMALL_HYPERPARAMS)
    predictions_df = predict(
        retrained_model, predict(model, archive, "first"), "second"
    )
    assert predictions_df.where("abs(first - second) > 1e-9 OR isnan(first)").isEmpty()


def test_fit_handles_all_nan_feature_and_rejects_empty_input(spark, split):
    train_df = split.train.selectExpr(
        f"* EXCEPT ({FEATURES[0]})", f"double('nan') AS {FEATURES[0]}"
    )
    assert evaluate(fit(train_df, Hyperparams(1, 3, 0.1)), train_df, PRICE)["r2"] > 0.3
    with pytest.raises(ValueError, match="no row"):
        fit(table(spark, "feature_archive", []), SMALL_HYPERPARAMS)


def test_load_best_returns_latest_run_with_lowest_mse(spark, model, tmp_path):
    registry = Home(spark, str(tmp_path)).registry
    with pytest.raises(LookupError, match="train one first"):
        registry.load_best()
    run_ids = [
        registry.log_run(model, SMALL_HYPERPARAMS, {"mse": mse}, datetime(2024, 1, day))
        for day, mse in [(4, None), (2, 2.0), (1, 2.0)]
    ]
    assert registry.load_best().run_id == run_ids[1]
    with pytest.raises(LookupError):
        registry.load_best("Spot_Price")


def test_reloaded_model_gives_identical_predictions(spark, rough_dir, split):
    scored_pdf = queries.holdout_predictions(spark, rough_dir).toPandas()
    assert len(scored_pdf) == split.n_train + split.n_test
    assert np.isfinite(scored_pdf.predicted_price).all()
    assert (scored_pdf.predicted_price == scored_pdf.reloaded_price).all()
    test_pdf = scored_pdf[scored_pdf.split_side == "test"]
    assert (
        np.square(test_pdf.predicted_price - test_pdf.price).mean()
        < 0.5 * test_pdf.price.var()
    )


def test_learning_curve_matches_model_with_fewer_trees(split, model):
    curve = (
        compute_learning_curve(split, replace(SMALL_HYPERPARAMS, n_estimators=5))
        .orderBy("n_trees")
        .collect()
    )
    train_errors = [row.train_mse for row in curve]
    assert train_errors == sorted(train_errors, reverse=True) and len(train_errors) == 5
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_mse)
    ]
    assert curve[1].test_mse == pytest.approx(evaluate(model, split.test, PRICE)["mse"])


def test_permutation_importance_is_nonzero_only_for_used_features(split, model):
    ranking = (
        compute_permutation_importance(model, split.test)
        .orderBy("importance_rank")
        .collect()
    )
    used_features = {
        FEATURES[index] for index in model.stages[-1].featureImportances.indices
    }
    assert {row.feature for row in ranking if row.importance != 0} == used_features
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert (
        len(ranking) == 14
        and ranking[0].importance > 0
        and ranking[0].n_test == split.n_test
    )
    assert ranking[0].base_mse == pytest.approx(
        evaluate(model, split.test, PRICE)["mse"]
    )


def test_contributions_equal_differences_between_node_means(spark):
    samples = [(0, 0, 0), (0, 0, 0), (0, 1, 6), (1, 0, 42)]
    rows = [
        {"grid_id": n, "market_date": date(2024, 1, 1), PRICE: price}
        | {FEATURES[0]: a, FEATURES[3]: b}
        for n, (a, b, price) in enumerate(samples)
    ]
    history_df = table(spark, "feature_archive", rows)
    explained_df = explain_estimates(
        fit(history_df, Hyperparams(1, 2, 0.1)), history_df, history_df
    )
    contributions_df = explained_df.selectExpr(
        "grid_id", "base", "contributions[0]", "contributions[3]"
    )
    assert to_sorted_tuples(contributions_df) == [
        (0, 12, -10, -2),
        (1, 12, -10, -2),
        (2, 12, -10, 4),
        (3, 12, 30, 0),
    ]


def test_contributions_sum_to_prediction_and_have_zero_mean(spark, rough_dir, archive):
    pdf = queries.explain_price_predictions(
        spark, rough_dir, SMALL_HYPERPARAMS
    ).toPandas()
    contributions = np.stack(pdf.contributions)
    has_price = pdf.price.notna()
    assert contributions.shape == (archive.count(), 14)
    assert list(pdf.base_price + contributions.sum(axis=1)) == pytest.approx(
        list(pdf.predicted_price)
    )
    assert contributions[has_price].mean(axis=0) == pytest.approx(
        np.zeros(14), abs=1e-9
    )


def test_backtest_does_not_leak_future_data(spark):
    def run_backtest(corrupt_from: date):
        days = [date(2024, 1, 1) + timedelta(n) for n in range(91) if n != 40]
        rows = [
            {"grid_id": 1, "market_date": day}
            | dict.fromkeys(
                MEASURES, 1e6 if day >= corrupt_from else day.toordinal() % 2
            )
            for day in days
        ]
        history_df = table(spark, "feature_archive", rows)
        return run_next_day_backtest(history_df, Hyperparams(1, 2, 0.1)).collect()

    baseline = run_backtest(date.max)
    assert {(row.market_date.month, row.n_train) for row in baseline} == {
        (2, 30),
        (3, 57),
    }
    assert len(baseline) == 58 and all(
        row.predicted_price == row.price for row in baseline
    )
    cutoff = date(2024, 3, 10)
    predictions_to_cutoff = [
        {
            (row.market_date, row.predicted_price)
            for row in rows
            if row.market_date <= cutoff
        }
        for rows in (baseline, run_backtest(cutoff))
    ]
    assert predictions_to_cutoff[0] == predictions_to_cutoff[1]


def test_trains_and_logs_one_model_per_grid(spark, archive, tmp_path):
    home = Home(spark, str(tmp_path))
    results_by_grid = {
        row.grid_id: row for row in train_per_grid(archive, home).collect()
    }
    for grid_id, n_rows in (
        filter_labelled(archive).groupBy("grid_id").count().collect()
    ):
        row = results_by_grid[grid_id]
        assert (row.n_test, row.n_train) == (-(-3 * n_rows // 10), n_rows - row.n_test)
        assert row.trained == (n_rows >= 50)
        assert (
            row.mse < row.baseline_mse if row.trained else row[4:] == (None, None, None)
        )
    assert home.runs.read().count() == sum(
        row.trained for row in results_by_grid.values()
    )

    grid_df = filter_labelled(archive).where("grid_id = 1")
    assert train_per_grid(grid_df.repartition(3), home).first() == results_by_grid[1]
    assert evaluate(load_grid_model(home, 1), grid_df, PRICE)["r2"] > 0.7
    with pytest.raises(LookupError):
        load_grid_model(home, -1)


def test_ridge_weights_solve_the_normal_equations(spark, rough_dir, archive):
    pdf = archive.toPandas().dropna()
    features, price = pdf[list(FEATURES)], pdf[PRICE]
    standardized = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    gram = standardized.T @ standardized / len(pdf) + 0.1 * np.eye(14)
    weights = np.linalg.solve(gram, standardized.T @ price / len(pdf))
    terms_pdf = queries.ridge_price_baseline(spark, rough_dir).toPandas()
    assert list(terms_pdf.term) == ["intercept", *FEATURES] and set(
        terms_pdf.n_rows
    ) == {len(pdf)}
    assert list(terms_pdf.weight) == pytest.approx([price.mean(), *weights], rel=1e-9)
    assert list(terms_pdf.feature_sd[1:]) == pytest.approx(
        list(features.std(ddof=0)), rel=1e-9
    )


def test_ridge_assigns_zero_weight_to_constant_features(spark):
    df = spark.range(2).selectExpr("double(id) AS x", "0.1D AS flat", "id * 22D AS y")
    assert dict(
        to_sorted_tuples(fit_ridge(df, ["x", "flat"], "y", 0.1), "term", "weight")
    ) == (pytest.approx({"intercept": 11, "x": 10, "flat": 0}))
    assert to_sorted_tuples(fit_ridge(df, ["x"], "flat", 0.1), "weight") == [
        (0,),
        (0.1,),
    ]
    assert fit_ridge(df.limit(0), ["x"], "y", 0.1).isEmpty()
