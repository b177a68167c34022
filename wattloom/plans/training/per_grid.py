"""A separate price model for every grid.

There are many grids, each with at most one row per day, so they are fitted in parallel, each within
a single task. Training runs the same passes as the pooled search, with no shuffle between them.
"""

import json
import math
import uuid
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wattloom.functions.sql import constant_literal, literal
from wattloom.home import Home
from wattloom.models.boosting import filter_labelled
from wattloom.models.ensemble import ensemble_model
from wattloom.models.registry import EXPERIMENT, to_logged_params, utc_now
from wattloom.models.search import examples
from wattloom.models.settings import SPOT_PRICE_PROBLEM, ProblemSpec, Hyperparams
from wattloom.models.trees import MAX_BLOCK_ROWS, Block, Bundle, Encoding, predict
from wattloom.operators.sampling import holdout_size, random_draw
from wattloom.schema import RUN_PARAMS
from wattloom.session import ship_package

GRID_SETTING = Hyperparams(n_estimators=60, max_depth=4, learning_rate=0.1)
MIN_ROWS = 50

_EXPERIMENT_PREFIX = f"{EXPERIMENT}_grid_"
_MODEL_TABLE = "grid_models"
_ROWS_PER_TASK = 100_000
_REPORT_SCHEMA = (
    "grid_id bigint, n_train bigint, n_test bigint, mse double, baseline_mse double"
)


def fit_grid(
    features: np.ndarray,
    labels: np.ndarray,
    draws: np.ndarray,
    setting: Hyperparams,
    seed: int,
) -> dict:
    """Fit boosted trees on one grid's training rows and return the model as a serializable dict."""
    encoding = Encoding.of(features, labels, np.ptp(labels), setting.max_bins)
    bundle = Bundle((setting,), encoding, len(labels), seed)
    columns = features, labels, draws, np.zeros(len(labels), bool)
    blocks = [
        Block.of(
            bundle, *(column[start : start + MAX_BLOCK_ROWS] for column in columns)
        )
        for start in range(0, len(labels), MAX_BLOCK_ROWS)
    ]
    trees = [[] for _ in range(setting.n_estimators)]
    for step in range(bundle.n_steps()):
        totals_by_block = [block.totals(bundle, step) for block in blocks]
        for tree in bundle.growing(step):
            totals = reduce(
                add, (block_totals[tree] for block_totals in totals_by_block)
            )
            trees[tree].append(bundle.split(step, tree, totals))
        latest_splits = {tree: trees[tree][-1] for tree in bundle.growing(step)}
        blocks = [block.advanced(latest_splits) for block in blocks]
    return bundle.document(0, trees)


def _fit_grids(
    rows: DataFrame, setting: Hyperparams, problem: ProblemSpec
) -> DataFrame:
    def fit_and_evaluate(grid_pdf: pd.DataFrame) -> pd.DataFrame:
        grid_pdf = grid_pdf.sort_values(["split_draw", "draw"])
        features = np.stack(grid_pdf["features"]).astype(float)
        prices = grid_pdf["label"].to_numpy()
        draws = grid_pdf["draw"].to_numpy()
        n_test = holdout_size(len(grid_pdf), problem.test_share)
        result = [None] * 4
        if len(grid_pdf) >= MIN_ROWS:
            train_data = features[n_test:], prices[n_test:], draws[n_test:]
            model = fit_grid(*train_data, setting, problem.seed)
            result = [
                np.square(predict(model, features[:n_test]) - prices[:n_test]).mean(),
                np.square(model["base"] - prices[:n_test]).mean(),
                prices[:n_test].var(),
                json.dumps(model),
            ]
        return pd.DataFrame(
            [[grid_pdf["grid_id"].iloc[0], len(grid_pdf) - n_test, n_test, *result]]
        )

    context = rows.sparkSession.sparkContext
    ship_package(context)
    # Training is CPU-heavy on little data, so set the partition count instead of sizing by bytes.
    n_partitions = max(
        context.defaultParallelism, math.ceil(rows.count() / _ROWS_PER_TASK)
    )
    split_draw_sql = f"{random_draw(problem.keys, problem.seed, 'split')} AS split_draw"
    return (
        examples(rows, problem, "grid_id", split_draw_sql)
        .repartition(n_partitions, "grid_id")
        .groupBy("grid_id")
        .applyInPandas(
            fit_and_evaluate, f"{_REPORT_SCHEMA}, test_variance double, document string"
        )
    )


def train_per_grid(
    features_df: DataFrame,
    home: Home,
    setting: Hyperparams = GRID_SETTING,
    problem: ProblemSpec = SPOT_PRICE_PROBLEM,
) -> DataFrame:
    """Split, fit and evaluate separately for each grid with at least `MIN_ROWS` labelled rows.

    Each model is logged as a run of the experiment `spot_price_grid_<id>` and saved as a row in a
    shared table, since a directory per model would create millions of files. `baseline_mse` is the
    error of always predicting the grid's mean training price.
    """
    models_table = home.table(_MODEL_TABLE)
    started_at = utc_now()
    models_df = models_table.append(
        _fit_grids(filter_labelled(features_df, problem), setting, problem).selectExpr(
            "*",
            f"md5(concat('{uuid.uuid4().hex}', grid_id)) AS run_id",
            f"{constant_literal(list(problem.features), 'array<string>')} AS features",
        )
    )
    home.runs.append(
        models_df.where("mse IS NOT NULL").selectExpr(
            "run_id",
            f"concat('{_EXPERIMENT_PREFIX}', grid_id) AS experiment",
            "'boosted_trees' AS run_name",
            f"TIMESTAMP_NTZ'{started_at}' AS started_at",
            "'FINISHED' AS run_status",
            f"{constant_literal(to_logged_params(setting), RUN_PARAMS)} AS params",
            "mse",
            "sqrt(mse) AS rmse",
            "if(test_variance > 0, 1 - mse / test_variance, double(mse = 0)) AS r2",
            f"{literal(models_table.path)} AS model_path",
        )
    )
    return models_df.selectExpr(
        "grid_id",
        "n_train",
        "n_test",
        "mse IS NOT NULL AS trained",
        "mse",
        "sqrt(mse) AS rmse",
        "baseline_mse",
    )


def load_grid_model(home: Home, grid_id: int) -> PipelineModel:
    """Load the model of a grid's best run. Raises a LookupError if it has none."""
    run = home.registry.best_run(f"{_EXPERIMENT_PREFIX}{grid_id}")
    model_row = (
        home.table(_MODEL_TABLE).read().where(f"run_id = {literal(run.run_id)}").first()
    )
    return ensemble_model(model_row.document, model_row.features)
