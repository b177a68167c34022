"""Training, replay, scoring and monitoring as one job."""

from pyspark.sql import DataFrame

from wattloom.home import Home
from wattloom.models.boosting import split_holdout
from wattloom.models.settings import Hyperparams
from wattloom.plans.monitoring.accuracy import overall_error
from wattloom.plans.scoring.replay import draw_replay_set, score_batches
from wattloom.plans.stages import JobRun
from wattloom.plans.training.train import fit_and_log
from wattloom.sources.inputs import create_local_dataframe

_REPORT_SCHEMA = (
    "n_train bigint, n_test bigint, n_replay bigint, n_batches bigint, n_logged bigint, "
    "n_skipped bigint, n_pairs bigint, test_rmse double, rmse double, r2 double"
)


def retrain(features_df: DataFrame, home: Home, hyperparams: Hyperparams) -> DataFrame:
    """Train a model, score a replay sample with the best model, and return a one-row report.

    Each run writes a new prediction log, and stages read the persisted output of earlier stages.
    An interrupted job resumes at the first incomplete stage without logging duplicate batches.
    """
    run = JobRun(home, "retraining")
    prediction_log = home.table(f"{run.name}_predictions")

    def train() -> dict:
        split = split_holdout(features_df)
        (metrics,) = fit_and_log(split, home.registry, [hyperparams]).values()
        return {
            "n_train": split.n_train,
            "n_test": split.n_test,
            "test_rmse": metrics["rmse"],
        }

    def sample() -> None:
        home.replay.replace(draw_replay_set(features_df))

    def score() -> dict:
        replay_df = home.replay.read()
        scored_df = score_batches(
            replay_df, home.registry, prediction_log, home.set_aside, load_id=run.name
        )
        counts_df = scored_df.selectExpr(
            "count(*) AS n_replay",
            "coalesce(max(batch), 0) AS n_batches",
            "count(predicted_price) AS n_logged",
            "count_if(predicted_price IS NULL) AS n_skipped",
        )
        return counts_df.first().asDict()

    def monitor() -> dict:
        return overall_error(prediction_log.read(), home.replay.read()).first().asDict()

    run_metrics = run.finish(train, sample, score, monitor)
    return create_local_dataframe(home.spark, [run_metrics], _REPORT_SCHEMA)
