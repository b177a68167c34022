"""Extraction jobs that read requests, the catalog and recorded responses from a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.home import Home
from wattloom.operators.calendar import explode_range_to_months
from wattloom.operators.flatten import count_column_values
from wattloom.plans.extraction.audit import audit_calls
from wattloom.plans.extraction.backfill import Period, backfill
from wattloom.plans.extraction.landing import land_lists, plan_list_calls
from wattloom.plans.extraction.readings import responses_to_readings
from wattloom.plans.extraction.register import entity_history, detect_entity_changes
from wattloom.plans.extraction.requests import (
    plan_calls_for_requests,
    summarize_requests,
    resolve,
)
from wattloom.schema import CALL_KEY
from wattloom.sources.inputs import read_table, read_tables, ensure_min_partitions
from wattloom.sources.responses import (
    parse_record_fields,
    recorded,
    parse_typed_records,
    filter_unusable_responses,
)
from wattloom.sources.service import (
    URL_SETTING,
    HttpTransport,
    LiveService,
    RetryPolicy,
    Transport,
)

RECORDED_PERIOD = Period(start_year=2024, end_year=2024, end_month=4)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "api_responses"))


def resolve_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each extract request against the catalog, reporting the reason if it is invalid."""
    resolved = resolve(
        *read_tables(spark, data_dir, "extract_requests", "metric_catalog")
    )
    return resolved.select("request_id", "outcome", "entity_kind", "grain", "dataset")


def plan_month_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calendar months covered by a backfill of each request's years."""
    requests = read_table(spark, data_dir, "extract_requests")
    return explode_range_to_months(requests).select(
        "request_id", "month_start", "month_end"
    )


def plan_request_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request into calls that fit the API's date range limits."""
    calls = plan_calls_for_requests(
        *read_tables(spark, data_dir, "extract_requests", "metric_catalog")
    )
    return calls.selectExpr(
        "request_id",
        "chunk_no",
        "start_date AS chunk_start",
        "end_date AS chunk_end",
        "metric_id",
        "entity_kind",
        "endpoint",
    )


def scan_requested_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the recorded responses for each request."""
    requests, catalog = read_tables(
        spark, data_dir, "extract_requests", "metric_catalog"
    )
    return summarize_requests(requests, catalog, _responses(spark, data_dir))


def fetch_live_metrics(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    transport: Transport | None = None,
    retries: RetryPolicy = RetryPolicy(),
    per_call: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Call the API for all requests and their grids' reference lists, logging every attempt.

    If `transport` is not given, the API URL is read from `spark.wattloom.service.url`.
    """
    transport = transport or HttpTransport(spark.conf.get(URL_SETTING))
    requests, catalog = read_tables(
        spark, data_dir, "extract_requests", "metric_catalog"
    )
    calls = (
        plan_calls_for_requests(requests, catalog)
        .select(*CALL_KEY)
        .unionByName(plan_list_calls(requests))
    )
    response_log = Home(spark, home_dir).responses
    return LiveService(transport, response_log, retries, per_call=per_call)(calls)


def audit_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded call by its attempts to find those that need to be retried."""
    return audit_calls(read_table(spark, data_dir, "api_responses"))


def _flatten_series(home: Home, data_dir: str, endpoint: str) -> DataFrame:
    responses = read_table(home.spark, data_dir, "api_responses").filter(
        f"endpoint = '{endpoint}'"
    )
    home.table(f"unusable_{endpoint}_responses").replace(
        filter_unusable_responses(responses)
    )
    records = parse_typed_records(
        ensure_min_partitions(responses),
        endpoint,
        ["response_id", "grid_id", "metric_id"],
    )
    return records.selectExpr(
        "response_id", "record_no", "* EXCEPT (response_id, record_no)"
    )


def flatten_hourly_responses(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Flatten hourly responses into rows with one column per hour, quarantining unusable responses."""
    return _flatten_series(Home(spark, home_dir), data_dir, "hourly")


def flatten_daily_responses(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Flatten daily responses into rows of date, entity and value, quarantining unusable responses."""
    return _flatten_series(Home(spark, home_dir), data_dir, "daily")


def flatten_annual_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten annual responses into rows of entity, year, month and value."""
    responses = read_table(spark, data_dir, "api_responses")
    records = parse_typed_records(responses, "annual", ["response_id", "grid_id"])
    return records.selectExpr(
        "response_id", "record_no", "* EXCEPT (response_id, record_no)"
    )


def union_drifting_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each series' responses by column name and report the completeness of each column."""
    series_key = ["metric_id", "entity_kind"]
    records = parse_record_fields(
        _responses(spark, data_dir), ["hourly", "daily"], series_key
    )
    return count_column_values(records, series_key, "_")


def extract_reference_lists(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Land every grid's lists of metrics, plants, rivers, reservoirs, companies and producers."""
    home = Home(spark, home_dir)
    responses = read_table(spark, data_dir, "api_responses")
    landed = land_lists(responses, responses, home.landing)
    home.table("unanswered_lists").replace(landed.unanswered)
    return landed.records


def compare_lists_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest reference lists with the register to find added, removed and changed entities."""
    return detect_entity_changes(
        *read_tables(spark, data_dir, "api_responses", "market_entities")
    )


def track_entity_history(
    spark: SparkSession, data_dir: str, home_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each listed entity's name, type and owner."""
    history = Home(spark, home_dir).table("entity_history")
    history.replace(entity_history(read_table(spark, data_dir, "api_responses")))
    return history.read()


def extract_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hourly responses to `hourly_readings` rows, treating refetches as corrections."""
    catalog = read_table(spark, data_dir, "metric_catalog")
    return responses_to_readings(_responses(spark, data_dir), catalog, "hourly")


def extract_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily responses to `daily_readings` rows, treating refetches as corrections."""
    return responses_to_readings(
        *read_tables(spark, data_dir, "api_responses", "metric_catalog"), "daily"
    )


def backfill_metric_series(
    spark: SparkSession,
    data_dir: str,
    home_dir: str | None = None,
    period: Period = RECORDED_PERIOD,
) -> DataFrame:
    """Backfill every dataset in the catalog from the recorded responses, month by month."""
    responses, catalog = read_tables(spark, data_dir, "api_responses", "metric_catalog")
    return backfill(
        recorded(responses), catalog, responses, period, Home(spark, home_dir)
    )
