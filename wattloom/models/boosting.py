"""Distributed training of a single gradient-boosted tree model with MLlib."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from wattloom.functions.metrics import regression_metrics
from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import present
from wattloom.models.settings import SPOT_PRICE_PROBLEM, ProblemSpec, Hyperparams
from wattloom.operators.columns import require_columns
from wattloom.operators.sampling import Shuffle, holdout_size, split_and_fold
from wattloom.session import checkpoint_to_shared_dir, get_shared_dir

ESTIMATE_COL = "estimate"
_VECTOR_COL = "feature_vector"
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split of labelled rows, with `split_side` and `fold` columns."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("split_side = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter("split_side = 'test'")


def filter_labelled(
    df: DataFrame, problem: ProblemSpec = SPOT_PRICE_PROBLEM
) -> DataFrame:
    """Drop rows whose label is null or NaN. Missing feature values are allowed."""
    require_columns(
        df, [*problem.keys, *problem.features, problem.label], "the feature table"
    )
    return df.filter(f"{present(problem.label)} IS NOT NULL")


def split_holdout(
    df: DataFrame, problem: ProblemSpec = SPOT_PRICE_PROBLEM
) -> HoldoutSplit:
    """Split the labelled rows and checkpoint the result for reuse in training and evaluation."""
    shuffle = Shuffle(filter_labelled(df, problem), problem.keys, problem.seed, "split")
    split_df = checkpoint_to_shared_dir(
        split_and_fold(shuffle, problem.test_share, problem.n_folds)
    )
    n_test = holdout_size(shuffle.size, problem.test_share)
    return HoldoutSplit(split_df, shuffle.size - n_test, n_test)


def fit(
    train_df: DataFrame,
    hyperparams: Hyperparams,
    problem: ProblemSpec = SPOT_PRICE_PROBLEM,
) -> PipelineModel:
    """Fit gradient-boosted trees to labelled rows.

    Missing feature values are imputed with the training mean, or 0 if the feature has no values.
    The means and feature order are stored in pipeline stages and saved with the model.
    """
    spark = train_df.sparkSession
    finite_mean_exprs = (
        f"avg({f}) FILTER (WHERE abs({f}) < double('inf'))" for f in problem.features
    )
    n_rows, *means = train_df.selectExpr("count(*)", *finite_mean_exprs).first()
    if not n_rows:
        raise ValueError(f"there is no row with a {problem.label} to learn from")

    imputed_cols = [f"{name}_filled" for name in problem.features]
    impute_sql = ", ".join(
        f"coalesce({present(name)}, {mean or 0.0!r}D) AS {imputed_col}"
        for name, mean, imputed_col in zip(problem.features, means, imputed_cols)
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(inputCols=imputed_cols, outputCol=_VECTOR_COL),
    ]
    gbt = GBTRegressor(
        featuresCol=_VECTOR_COL,
        labelCol=problem.label,
        predictionCol=ESTIMATE_COL,
        lossType="squared",
        maxIter=hyperparams.n_estimators,
        maxDepth=hyperparams.max_depth,
        maxBins=hyperparams.max_bins,
        # Halve the learning rate because MLlib's gradient is twice the residual.
        stepSize=hyperparams.learning_rate / 2,
        subsamplingRate=hyperparams.subsample,
        # The fraction must be formatted as a decimal: "1" would mean one feature.
        featureSubsetStrategy=repr(float(hyperparams.colsample_bytree)),
        seed=problem.seed,
    )

    # MLlib samples per partition, so partition and sort by key to make training reproducible.
    n_partitions = max(2, math.ceil(n_rows / _ROWS_PER_TASK))
    partitioned_df = train_df.repartition(
        n_partitions, *problem.keys
    ).sortWithinPartitions(*problem.keys)
    # With a checkpoint directory set, MLlib truncates its lineage every ten trees.
    get_shared_dir(spark)
    gbt_model = gbt.fit(PipelineModel(feature_stages).transform(partitioned_df))
    return PipelineModel([*feature_stages, gbt_model])


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = ESTIMATE_COL
) -> DataFrame:
    """Add a prediction column to a batch or streaming DataFrame."""
    return model.transform(df).selectExpr(
        *df.columns, f"{ESTIMATE_COL} AS {output_col}"
    )


def evaluate(
    model: PipelineModel, df: DataFrame, label: str
) -> dict[str, float | None]:
    """Return the model's `mse`, `rmse` and `r2` on labelled rows."""
    return (
        predict(model, df)
        .agg(*to_aliased_columns(**regression_metrics(label, ESTIMATE_COL)))
        .first()
        .asDict()
    )


def staged_mse(model: PipelineModel, df: DataFrame) -> list[float]:
    """Return the MSE after each boosting iteration of a model from `fit`, in a single pass."""
    *feature_stages, gbt_model = model.stages
    return list(
        gbt_model.evaluateEachIteration(
            PipelineModel(feature_stages).transform(df), "squared"
        )
    )
