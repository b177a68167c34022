"""Shadow testing: evaluate a candidate model on logged traffic before deployment."""

from pyspark.sql import DataFrame

from wattloom.functions.metrics import regression_metrics, rmse
from wattloom.functions.sql import literal, to_aliased_columns
from wattloom.home import Home
from wattloom.models.boosting import fit, filter_labelled, predict
from wattloom.models.registry import EXPERIMENT, utc_now
from wattloom.models.settings import Hyperparams
from wattloom.plans.monitoring.pairs import get_complete_pairs
from wattloom.schema import FEATURES, GRID_DAY_KEY
from wattloom.session import materialize_as_parquet

# Servers load the best run of their own experiment, so a separate one keeps candidates unserved.
CANDIDATE_EXPERIMENT = f"{EXPERIMENT}_candidates"


def run_shadow_test(
    log: DataFrame, archive: DataFrame, home: Home, hyperparams: Hyperparams
) -> DataFrame:
    """Compare a candidate model with each served run, on predictions that have an actual price.

    The candidate is trained only on days without such a prediction, and scores the features as they
    were logged. It is logged under `CANDIDATE_EXPERIMENT`, and the `shadow_pairs` table is
    overwritten with each served prediction, its actual price and the candidate's prediction.
    """
    started_at = utc_now()
    pair_exprs = [
        *GRID_DAY_KEY,
        "coalesce(run_id, 'unknown') AS run_id",
        "real_value",
        "predicted_value",
    ]
    pairs = materialize_as_parquet(
        get_complete_pairs(log, archive).selectExpr(*pair_exprs, *FEATURES)
    )
    scored_days = pairs.select(*GRID_DAY_KEY).distinct()
    training_data = materialize_as_parquet(
        filter_labelled(archive).join(scored_days, list(GRID_DAY_KEY), "left_anti")
    )
    candidate = fit(training_data, hyperparams)

    rescored = materialize_as_parquet(
        predict(candidate, pairs, "candidate_value").drop(*FEATURES)
    )
    metrics = rescored.agg(
        *to_aliased_columns(**regression_metrics("real_value", "candidate_value"))
    ).first()
    run_id = home.registry.log_run(
        candidate, hyperparams, metrics.asDict(), started_at, CANDIDATE_EXPERIMENT
    )
    shadow_table = home.table("shadow_pairs")
    shadow_table.replace(
        rescored.selectExpr("*", f"{literal(run_id)} AS candidate_run_id")
    )
    is_candidate_closer = (
        "abs(candidate_value - real_value) < abs(predicted_value - real_value)"
    )
    agg_columns = to_aliased_columns(
        n_train=f"{training_data.count()}L",
        n_pairs="count(*)",
        served_rmse=rmse("real_value", "predicted_value"),
        candidate_rmse=rmse("real_value", "candidate_value"),
        n_candidate_closer=f"count_if({is_candidate_closer})",
    )
    return shadow_table.read().groupBy("run_id").agg(*agg_columns)
