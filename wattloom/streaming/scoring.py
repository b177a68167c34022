"""Streaming jobs for request scoring and prediction monitoring.

Both persist their state in tables. A stateful stream would run without adaptive query execution
and send all duplicates of a request, or all predictions for one day, to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.metrics import error_moments, pooled_moments, r2_of
from wattloom.functions.sql import literal, to_aliased_columns
from wattloom.home import Home
from wattloom.models.registry import EXPERIMENT, ServedModel
from wattloom.plans.monitoring.pairs import get_complete_pairs
from wattloom.plans.scoring.log import PredictionLog, score_and_log
from wattloom.plans.scoring.records import check_records
from wattloom.plans.scoring.serving import serve
from wattloom.schema import FEATURES
from wattloom.session import checkpoint_to_shared_dir, materialize_as_parquet
from wattloom.streaming.running import StreamingJob


class RequestScorer(StreamingJob):
    """Scores and logs valid records and quarantines invalid ones, deduplicating by request ID."""

    name = "request_scorer"

    def __init__(
        self, home: Home, model: ServedModel | None, log: PredictionLog | None = None
    ):
        super().__init__(home)
        self.served = model
        self.first_seen = home.table("seen_requests", dated_by="received_on")
        self.log = log or home.predictions
        self.quarantine = home.table("quarantined_records")

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `scoring_requests`."""
        return self._start(requests, interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Record each request's first load ID and score the requests first seen in this load."""
        ids = batch_df.selectExpr(
            "request_id", "date(received_at) AS received_on"
        ).distinct()
        if self.first_seen.exists():
            seen_ids = self.first_seen.matching(ids).filter(
                f"load_id != {literal(load_id)}"
            )
            ids = ids.join(seen_ids, "request_id", "left_anti")
        new_ids = materialize_as_parquet(
            ids.selectExpr("*", f"{literal(load_id)} AS load_id")
        )
        self.first_seen.upsert(new_ids, ids.columns)
        self._score(batch_df.join(new_ids, "request_id", "left_semi"), load_id)

    def _score(self, requests: DataFrame, load_id: str) -> None:
        records = checkpoint_to_shared_dir(
            check_records(requests.dropDuplicates(["request_id"]))
        )
        self.quarantine.append(records.filter("bad_fields != ''"), load_id)
        score_and_log(records.filter("bad_fields = ''"), self.served, self.log, load_id)


class BestRunServer(RequestScorer):
    """Serves requests with an experiment's best run, accepting or rejecting each as a whole.

    The model is loaded at startup, so a better run is picked up only after a restart.
    """

    name = "best_run_server"

    def __init__(
        self, home: Home, experiment: str = EXPERIMENT, log: PredictionLog | None = None
    ):
        super().__init__(home, None, log)
        self.registry = home.registry
        self.experiment = experiment
        self.rejections = home.rejections

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Load the best run and start the query. Raises LookupError if the experiment has none."""
        self.served = self.registry.load_best(self.experiment)
        return super().start(requests, interval)

    def _score(self, requests: DataFrame, load_id: str) -> None:
        serve(requests, self.served, self.log, self.rejections, load_id)


def _merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    moments = pooled_moments()
    metrics = {"rmse": f"sqrt({moments['mse']})", "r2": r2_of(moments)}
    agg_exprs = to_aliased_columns(
        **moments, **metrics, last_logged_at="max(last_logged_at)"
    )
    return partial_aggs.groupBy("grid_id").agg(*agg_exprs)


class ErrorMonitor(StreamingJob):
    """Incrementally updates RMSE and R2 per grid against a static table of actual prices."""

    name = "error_monitor"

    def __init__(self, home: Home, prices: DataFrame):
        super().__init__(home)
        self.prices = prices
        self.errors = home.table("grid_errors")

    def start(
        self, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of `prediction_log`."""
        return self._start(predictions.drop(*FEATURES), interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Merge the batch's moments into the stored ones, unless the batch was already applied."""
        if self.errors.notes().get("last_load") != load_id:
            moments = error_moments("real_value", "predicted_value")
            pairs = get_complete_pairs(batch_df, self.prices)
            stats = pairs.groupBy("grid_id").agg(
                *to_aliased_columns(**moments, last_logged_at="max(logged_at)")
            )
            if self.errors.exists():
                stats = materialize_as_parquet(stats)
                stats = stats.union(
                    self.errors.matching(stats.select("grid_id")).select(*stats.columns)
                )
            self.errors.upsert(
                _merge_partial_aggregates(stats), ["grid_id"], last_load=load_id
            )

    def metrics(self) -> DataFrame:
        """Return the current metrics for each grid."""
        return self.errors.read().select(
            "grid_id", "n_pairs", "rmse", "r2", "last_logged_at"
        )
