"""Model registry and training run tracking."""

import uuid
from dataclasses import asdict
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from wattloom.functions.sql import to_aliased_columns
from wattloom.functions.values import present
from wattloom.models.settings import Hyperparams
from wattloom.schema import TABLE_SCHEMAS
from wattloom.sources.inputs import create_local_dataframe
from wattloom.sources.stored import StoredTable

EXPERIMENT = "spot_price"

# Sort key for runs, best first: lowest MSE, then latest start, then id. Null if the MSE is missing.
RUN_RANK = f"""CASE WHEN {present("mse")} IS NOT NULL
    THEN struct(mse, TIMESTAMP_NTZ'2000-01-01' - started_at, run_id) END"""


class ServedModel(NamedTuple):
    """A loaded model and the id of its training run."""

    run_id: str
    model: PipelineModel


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all table timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_logged_params(hyperparams: Hyperparams) -> list[dict[str, str]]:
    """Convert hyperparameters to the format of the run table's `params` column."""
    return [
        {"param_name": name, "param_value": str(v)}
        for name, v in asdict(hyperparams).items()
    ]


def get_best_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count and best run for each experiment, regardless of run status."""
    best_run_expr = f"min_by(struct(run_id, started_at, mse, model_path), {RUN_RANK})"
    return (
        runs_df.groupBy("experiment")
        .agg(*to_aliased_columns(n_runs="count(*)", best=best_run_expr))
        .select("experiment", "n_runs", "best.*")
    )


def summarise_parameter_effects(runs_df: DataFrame) -> DataFrame:
    """Summarise MSE by experiment and parameter value, comparing values as exact strings."""
    return (
        runs_df.filter(f"{present('mse')} IS NOT NULL")
        .selectExpr("*", "inline(array_distinct(params))")
        .filter("param_name IS NOT NULL AND param_value IS NOT NULL")
        .groupBy("experiment", "param_name", "param_value")
        .agg(
            *to_aliased_columns(
                n_runs="count(*)",
                mean_mse="avg(mse)",
                min_mse="min(mse)",
                best_run_id=f"min_by(run_id, {RUN_RANK})",
            )
        )
    )


class Registry:
    """A model registry backed by a run table and a directory with one saved model per run."""

    def __init__(self, runs: StoredTable, models_path: str):
        self.spark = runs.spark
        self.runs = runs
        self.models_path = models_path

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return f"{self.models_path}/{run_id}"

    def save(self, model: PipelineModel) -> str:
        """Save a model under a new run id, and return the id."""
        run_id = uuid.uuid4().hex
        model.save(self.model_path(run_id))
        return run_id

    def load(self, run_id: str) -> ServedModel:
        """Load a run's model."""
        return ServedModel(run_id, PipelineModel.load(self.model_path(run_id)))

    def log_run(
        self,
        model: PipelineModel,
        hyperparams: Hyperparams,
        metrics: dict[str, float | None],
        started_at: datetime,
        experiment: str = EXPERIMENT,
        run_name: str = "boosted_trees",
    ) -> str:
        """Save the model before appending its run record, so that every logged run can be served."""
        run_id = self.save(model)
        run = {
            "run_id": run_id,
            "experiment": experiment,
            "run_name": run_name,
            "started_at": started_at,
            "run_status": "FINISHED",
            "params": to_logged_params(hyperparams),
            "model_path": self.model_path(run_id),
            **metrics,
        }
        self.runs.append(
            create_local_dataframe(self.spark, [run], TABLE_SCHEMAS["model_runs"]),
            run_id,
        )
        return run_id

    def best_run(self, experiment: str = EXPERIMENT) -> Row:
        """Return the run with the lowest MSE. Raises a LookupError if there is none."""
        if self.runs.exists():
            runs_df = self.runs.read()
            best = get_best_runs(
                runs_df.filter(runs_df.experiment == experiment)
            ).first()
            if best and best.run_id:
                return best
        raise LookupError(
            f"there is no run of {experiment!r} with an MSE; train one first"
        )

    def load_best(self, experiment: str = EXPERIMENT) -> ServedModel:
        """Load the model of the experiment's best run."""
        return self.load(self.best_run(experiment).run_id)
