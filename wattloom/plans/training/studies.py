"""Price model evaluation: learning curves, permutation importance and backtesting."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wattloom.functions.sql import array_of, literal, to_aliased_columns
from wattloom.functions.values import start_of_month, present
from wattloom.models.boosting import (
    HoldoutSplit,
    fit,
    filter_labelled,
    predict,
    staged_mse,
)
from wattloom.models.settings import SPOT_PRICE_PROBLEM, ProblemSpec, Hyperparams
from wattloom.operators.sampling import Shuffle
from wattloom.schema import GRID_DAY_KEY, MEASURES, PRICE
from wattloom.session import checkpoint_to_shared_dir, map_concurrently
from wattloom.sources.inputs import create_local_dataframe

NEXT_DAY_PROBLEM = replace(SPOT_PRICE_PROBLEM, label="price", features=MEASURES)

_CURVE_SCHEMA = "n_trees int, n_train bigint, n_test bigint, train_mse double, test_mse double, is_best boolean"
_IMPORTANCE_SCHEMA = (
    "feature string, n_test bigint, base_mse double, shuffled_mse double, importance double, "
    "importance_rank int"
)
_BACKTEST_SCHEMA = (
    "grid_id bigint, market_date date, price double, previous_price double, n_train bigint, "
    "predicted_price double"
)


def compute_learning_curve(
    split: HoldoutSplit,
    hyperparams: Hyperparams,
    problem: ProblemSpec = SPOT_PRICE_PROBLEM,
) -> DataFrame:
    """Fit one model and return its training and test MSE after each boosting iteration."""
    model = fit(split.train, hyperparams, problem)
    train_errors = staged_mse(model, split.train)
    test_errors = staged_mse(model, split.test)
    best_iteration = test_errors.index(min(test_errors))
    rows = (
        {
            "n_trees": i + 1,
            "n_train": split.n_train,
            "n_test": split.n_test,
            "train_mse": train_mse,
            "test_mse": test_mse,
            "is_best": i == best_iteration,
        }
        for i, (train_mse, test_mse) in enumerate(zip(train_errors, test_errors))
    )
    return create_local_dataframe(split.rows.sparkSession, rows, _CURVE_SCHEMA)


def compute_permutation_importance(
    model: PipelineModel, test_df: DataFrame, problem: ProblemSpec = SPOT_PRICE_PROBLEM
) -> DataFrame:
    """Rank the features by the increase in MSE when each is permuted across rows.

    Joining two independent permutations on row number pairs every row with a random donor row. Each
    row is then scored once per feature, using the donor's value for that feature, in a single pass.
    """

    def permute_rows(salt: str) -> DataFrame:
        permutation = Shuffle(test_df, problem.keys, problem.seed, salt)
        return permutation.first(permutation.size)

    feature_cols = problem.features
    label_col = problem.label
    donor_sql = f"struct({', '.join(feature_cols)}) AS donor"
    donors_df = permute_rows("donor").selectExpr("row_no", donor_sql)
    permuted_df = (
        predict(model, permute_rows("recipient"), "base")
        .join(donors_df, "row_no")
        .selectExpr("*", f"explode({array_of(map(literal, feature_cols))}) AS feature")
        .selectExpr(
            "feature",
            label_col,
            f"pow(base - {label_col}, 2) AS base_error",
            *(
                f"if(feature = '{name}', donor.{name}, {name}) AS {name}"
                for name in feature_cols
            ),
        )
    )
    # Averaging the per-row error differences keeps an unused feature's importance at exactly 0.
    mse_increase_sql = f"avg(pow(estimate - {label_col}, 2) - base_error)"
    feature_stats = (
        predict(model, permuted_df, "estimate")
        .groupBy("feature")
        .agg(
            *to_aliased_columns(
                n_test="count(*)", base_mse="avg(base_error)", growth=mse_increase_sql
            )
        )
        .collect()
    )
    base_mse = min(row.base_mse for row in feature_stats)
    mse_by_feature = {row.feature: base_mse + row.growth for row in feature_stats}
    ranked_features = sorted(
        mse_by_feature, key=lambda name: (base_mse - mse_by_feature[name], name)
    )
    rows = (
        {
            "feature": name,
            "n_test": feature_stats[0].n_test,
            "base_mse": base_mse,
            "shuffled_mse": mse_by_feature[name],
            "importance": mse_by_feature[name] - base_mse,
            "importance_rank": rank,
        }
        for rank, name in enumerate(ranked_features, start=1)
    )
    return create_local_dataframe(test_df.sparkSession, rows, _IMPORTANCE_SCHEMA)


def run_next_day_backtest(
    features_df: DataFrame, hyperparams: Hyperparams, n_months: int = 3
) -> DataFrame:
    """Backtest next-day price forecasts over the latest `n_months`, refitting for each month.

    Each model trains on an expanding window of earlier months, so the first month is never tested.
    """
    spark = features_df.sparkSession
    lagged_df = features_df.selectExpr(
        "grid_id", "date_add(market_date, 1) AS market_date", *MEASURES
    )
    prices_df = filter_labelled(features_df).selectExpr(
        *GRID_DAY_KEY, f"{PRICE} AS price"
    )
    examples_df = checkpoint_to_shared_dir(
        prices_df.join(lagged_df, list(GRID_DAY_KEY))
    )
    monthly_counts = dict(
        examples_df.groupBy(*to_aliased_columns(month=start_of_month("market_date")))
        .count()
        .collect()
    )

    def forecast_month(month: date) -> DataFrame:
        model = fit(
            examples_df.filter(f"market_date < DATE'{month}'"),
            hyperparams,
            NEXT_DAY_PROBLEM,
        )
        test_df = examples_df.filter(f"{start_of_month('market_date')} = DATE'{month}'")
        n_train = sum(
            n_rows
            for data_month, n_rows in monthly_counts.items()
            if data_month < month
        )
        return predict(model, test_df, "predicted_price").selectExpr(
            *GRID_DAY_KEY,
            "price",
            f"{present(PRICE)} AS previous_price",
            f"{n_train}L AS n_train",
            "predicted_price",
        )

    forecast_dfs = map_concurrently(
        spark, forecast_month, sorted(monthly_counts)[1:][-n_months:]
    )
    return reduce(
        DataFrame.union,
        forecast_dfs,
        create_local_dataframe(spark, [], _BACKTEST_SCHEMA),
    )
