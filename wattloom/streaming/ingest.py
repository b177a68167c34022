"""Streaming ingestion that flattens API responses into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.sql import is_in
from wattloom.home import Home
from wattloom.operators.versions import get_latest_records
from wattloom.schema import CALL_KEY
from wattloom.session import (
    checkpoint_to_shared_dir,
    map_concurrently,
    materialize_as_parquet,
)
from wattloom.sources.inputs import ensure_min_partitions
from wattloom.sources.responses import classify_responses, parse_typed_records
from wattloom.streaming.running import StreamingJob

ENDPOINTS = ("hourly", "daily")


class ResponseIngest(StreamingJob):
    """Stores typed records from each API call's latest valid response, in one table per endpoint.

    `answers` tracks each call's response ID, even for empty responses, so a late-arriving older
    attempt cannot restore stale records. Both `answers` and the record tables are partitioned by
    the call's start date.
    """

    name = "response_ingest"

    def __init__(self, home: Home):
        super().__init__(home)
        self.quarantine = home.table("quarantined_responses")
        self.answers = home.table("call_answers", dated_by="start_date")
        self.records = {
            endpoint: home.table(f"{endpoint}_records", dated_by="start_date")
            for endpoint in ENDPOINTS
        }

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of `api_responses`."""
        series_responses = responses.filter(is_in("endpoint", ENDPOINTS))
        return self._start(series_responses, interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Quarantine invalid responses, then upsert each call's latest response and its records."""
        # Checkpoint the body only for quarantined responses.
        classified = checkpoint_to_shared_dir(
            classify_responses(batch_df).selectExpr(
                "* EXCEPT (body, n_items)", "if(problem IS NULL, NULL, body) AS body"
            )
        )
        self.quarantine.append(classified.filter("problem IS NOT NULL"), load_id)
        attempts = classified.filter("problem IS NULL").select(*CALL_KEY, "response_id")
        if self.answers.exists():
            attempts = attempts.unionByName(
                self.answers.matching(attempts.select(*CALL_KEY))
            )
        # A replayed batch selects the same latest responses, so the upserts are idempotent.
        latest = get_latest_records(attempts, CALL_KEY, ["response_id"])
        updated_calls = materialize_as_parquet(
            latest.join(classified, "response_id", "left_semi")
        )
        self.answers.upsert(updated_calls, CALL_KEY)

        def upsert_records(endpoint: str) -> None:
            calls = updated_calls.filter(f"endpoint = '{endpoint}'")
            responses = ensure_min_partitions(batch_df).join(
                calls, "response_id", "left_semi"
            )
            records = parse_typed_records(
                responses, endpoint, [*CALL_KEY, "response_id"]
            )
            self.records[endpoint].upsert(
                records.filter("market_date IS NOT NULL"), CALL_KEY, calls
            )

        map_concurrently(batch_df.sparkSession, upsert_records, ENDPOINTS)
