"""Scoring jobs on the requests, feature archive and readings in a data directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.home import Home
from wattloom.models.boosting import split_holdout
from wattloom.models.settings import QUICK_GRID, QUICK_HYPERPARAMS, Hyperparams
from wattloom.plans.features.daily import daily_features
from wattloom.plans.features.queries import FEATURE_TABLE
from wattloom.plans.scoring.log import score_and_log
from wattloom.plans.scoring.retrain import retrain
from wattloom.plans.scoring.serving import serve
from wattloom.schema import GRID_DAY_KEY, PREDICTION, PRICE
from wattloom.session import checkpoint_to_shared_dir, run_concurrently
from wattloom.sources.database import Database, DatabaseTable, get_configured_database
from wattloom.sources.inputs import read_table, read_tables

CANDIDATE_SETTINGS = (QUICK_HYPERPARAMS, replace(QUICK_HYPERPARAMS, max_depth=3))
PREDICTION_TABLE = "predictions"


def retrain_and_monitor(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    hyperparams: Hyperparams = QUICK_HYPERPARAMS,
) -> DataFrame:
    """Train a model, sample and score the replay set, and evaluate the logged predictions."""
    archive_df = read_table(spark, data_dir, "feature_archive")
    return retrain(archive_df, Home(spark, home_dir), hyperparams)


def append_predictions_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    n_appends: int = 2,
) -> DataFrame:
    """Append the prediction log to a database table, atomically per request, and read it back."""
    database = database or get_configured_database(spark, or_in_memory=True)
    log_df = read_table(spark, data_dir, "prediction_log")
    # (grid_id, logged_at) identifies a request, so hashing it keeps each one in a single transaction.
    for bucket in range(n_appends):
        batch_df = log_df.filter(
            f"pmod(xxhash64(grid_id, logged_at), {n_appends}) = {bucket}"
        )
        DatabaseTable(database, PREDICTION_TABLE).append(batch_df)
    return database.read_table(spark, PREDICTION_TABLE, split_by="grid_id")
