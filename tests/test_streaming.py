"""Tests that streaming jobs match batch results in any arrival order and recover from failures."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    MORNING,
    add_parquet_file,
    assert_same_rows,
    daily,
    hourly,
    make_hourly_body,
    make_response,
    run_sql,
    to_sorted_tuples,
)
from wattloom import datasets
from wattloom.definitions import sql_definitions
from wattloom.home import Home
from wattloom.sources.inputs import read_table, stream_table
from wattloom.sources.stored import StoredTable
from wattloom.streaming.ingest import ResponseIngest
from wattloom.streaming.readings import DailyTotals, FeedFreshness, ScarcityAlerts
from wattloom.streaming.scoring import ErrorMonitor

DEFINITIONS = sql_definitions()


class StreamHarness:
    """Test harness that writes input files and restarts the streaming job for each delivery."""

    def __init__(self, spark, folder: Path, job, *tables: str):
        self.spark = spark
        self.folder = folder / "arrivals"
        self.job = job
        self.tables = tables

    def _catch_up(self) -> None:
        streams = (
            stream_table(self.spark, str(self.folder), name) for name in self.tables
        )
        self.job.start(*streams).awaitTermination()

    def deliver(self, *rows_per_table, with_stops: bool = False) -> None:
        for name, rows in zip(self.tables, rows_per_table):
            add_parquet_file(self.folder, name, rows)
        if with_stops:
            # Fail once between table commits, then again before Spark commits the micro-batch.
            self._stop_after(StoredTable, "_commit")
            self._stop_after(self.job, "apply")
        self._catch_up()

    def _stop_after(self, target, method_name: str) -> None:
        original = getattr(target, method_name)

        def call_then_fail(*args):
            original(*args)
            raise InterruptedError

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target, method_name, call_then_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                self._catch_up()

    def deliver_shuffled(self, data_dir: str) -> None:
        """Deliver the tables in two random halves, injecting two failures during the second."""
        halves = []
        for name in self.tables:
            arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
            indices = random.Random(4).sample(range(len(arrow_table)), len(arrow_table))
            halves.append(
                [arrow_table.take(indices[::2]), arrow_table.take(indices[1::2])]
            )
        first_halves, second_halves = zip(*halves)
        self.deliver(*first_halves)
        self.deliver(*second_halves, with_stops=True)


def test_daily_totals(spark, rough_dir, tmp_path):
    job = DailyTotals(Home(spark, str(tmp_path)))
    StreamHarness(spark, tmp_path, job, "hourly_readings").deliver_shuffled(rough_dir)
    expected = run_sql(DEFINITIONS["stream_current_daily_totals"], rough_dir)
    assert_same_rows(job.totals.read().toArrow(), expected)


def test_feed_freshness(spark, rough_dir, tmp_path):
    job = FeedFreshness(Home(spark, str(tmp_path)))
    StreamHarness(spark, tmp_path, job, "daily_readings").deliver_shuffled(rough_dir)
    expected = run_sql(DEFINITIONS["stream_feed_freshness"], rough_dir)
    assert_same_rows(job.days().toArrow(), expected)


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    job = FeedFreshness(Home(spark, str(tmp_path / "home")))
    add_parquet_file(tmp_path, "daily_readings", [daily(-1, "a", 1.0)])
    query = job.start(
        stream_table(spark, str(tmp_path), "daily_readings"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        late_reading = daily(63, "a", 1.0, market_date=DAY - timedelta(4))
        add_parquet_file(
            tmp_path, "daily_readings", [daily(-1, "a", 1.0), late_reading]
        )
        query.processAllAvailable()
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert to_sorted_tuples(job.days()) == [(1, MORNING.date(), 2, 1, 5, DAY)]


def test_error_monitor(spark, rough_dir, archive, tmp_path):
    job = ErrorMonitor(Home(spark, str(tmp_path)), archive)
    StreamHarness(spark, tmp_path, job, "prediction_log").deliver_shuffled(rough_dir)
    expected = run_sql(DEFINITIONS["stream_monitor_metrics"], rough_dir)
    assert_same_rows(job.metrics().toArrow(), expected)


def test_scarcity_alert_is_raised_updated_and_retracted(spark, tmp_path):
    job = ScarcityAlerts(Home(spark, str(tmp_path)))
    harness = StreamHarness(spark, tmp_path, job, "hourly_readings", "daily_readings")
    late_fetched_at = MORNING + timedelta(days=400)

    harness.deliver([hourly(5, datasets.SPOT_PRICE, [10, None, 30, 20])], [])
    assert to_sorted_tuples(job.alerts.read()) == []
    harness.deliver([], [daily(1, datasets.SCARCITY_PRICE, 10.0)], with_stops=True)
    assert to_sorted_tuples(job.alerts.read()) == [(1, DAY, 10, 2, 3, 30)]
    harness.deliver(
        [hourly(4, datasets.SPOT_PRICE, [99])],
        [daily(2, datasets.SCARCITY_PRICE, 25.0)],
    )
    assert to_sorted_tuples(job.alerts.read()) == [(1, DAY, 25, 1, 3, 30)]
    harness.deliver(
        [hourly(1, datasets.SPOT_PRICE, [], fetched_at=late_fetched_at)], []
    )
    assert to_sorted_tuples(job.alerts.read()) == []


def test_only_newer_valid_response_replaces_records_for_a_request(spark, tmp_path):
    job = ResponseIngest(Home(spark, str(tmp_path)))
    harness = StreamHarness(spark, tmp_path, job, "api_responses")

    def read_stored_records():
        return to_sorted_tuples(
            job.records["hourly"].read(), "grid_id", "values_hour01"
        )

    def build_response(response_id, *values, **overrides):
        return make_response(
            response_id, make_hourly_body(*({"Hour01": v} for v in values)), **overrides
        )

    harness.deliver(
        [
            build_response(2, 1, 1),
            build_response(20, 7, grid_id=2),
            build_response(30, 8, grid_id=3),
        ]
    )
    newer_responses = [
        build_response(3, 2),
        build_response(4, 9, http_status=500),
        build_response(31, grid_id=3),
    ]
    harness.deliver(newer_responses, with_stops=True)
    assert read_stored_records() == [(1, 2), (2, 7)]
    harness.deliver([build_response(1, 5), build_response(29, 5, grid_id=3)])
    assert read_stored_records() == [(1, 2), (2, 7)]
    assert to_sorted_tuples(job.quarantine.read(), "response_id", "problem") == [
        (4, "failed")
    ]
