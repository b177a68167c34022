"""Resolve extract requests, plan their API calls and read the results."""

from datetime import date

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.operators.calendar import ORDERED_RANGE, split_range_into_chunks
from wattloom.operators.versions import get_latest_records
from wattloom.schema import CALL_KEY, TABLE_SCHEMAS
from wattloom.sources.catalog import DAYS_PER_CALL_EXPR
from wattloom.sources.inputs import create_local_dataframe
from wattloom.sources.responses import (
    ResponseSource,
    answers,
    summarize_responses,
    parse_typed_records,
)

_VARIANT_KEY = ["metric_id", "variant_pos"]


def resolve(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each request's `entity_kind`, `grain` and `dataset`, and add its `outcome`.

    The outcome is 'ok' or the first validation failure. A variant is identified by its position in
    the catalog, not by its stored number.
    """
    metrics = catalog.selectExpr("metric_id", "true AS is_listed").distinct()
    variants = catalog.select(*_VARIANT_KEY, "entity_kind", "grain", "dataset")
    outcome = f"""CASE
        WHEN is_listed IS NULL THEN 'unknown_metric'
        WHEN grain IS NULL THEN 'unknown_variant'
        WHEN {ORDERED_RANGE} THEN 'ok'
        ELSE 'bad_range'
    END AS outcome"""
    return (
        requests.join(metrics, "metric_id", "left")
        .join(variants, _VARIANT_KEY, "left")
        .selectExpr(*requests.columns, outcome, "entity_kind", "grain", "dataset")
    )


def plan_calls(resolved: DataFrame) -> DataFrame:
    """Split date ranges with a `metric_id` and `grain` into calls that fit the API's range limits.

    Replaces `start_date` and `end_date` with each call's bounds, and adds `chunk_no` and `endpoint`.
    """
    return split_range_into_chunks(resolved, DAYS_PER_CALL_EXPR).selectExpr(
        "* EXCEPT (start_date, end_date, chunk_start, chunk_end)",
        "grain AS endpoint",
        "chunk_start AS start_date",
        "chunk_end AS end_date",
    )


def plan_calls_for_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plan the API calls for all valid requests."""
    return plan_calls(
        requests.join(
            catalog.select(*_VARIANT_KEY, "entity_kind", "grain"), _VARIANT_KEY
        )
    )


def summarize_requests(
    requests: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the call counts, record count and value total for each request.

    Each response body is summarised once, before the shuffle, even if several requests share its call.
    """
    summaries = summarize_responses(responses).select(
        *CALL_KEY, "response_id", "n_records", "value_total"
    )
    totals = (
        plan_calls_for_requests(requests, catalog)
        .join(
            get_latest_records(summaries, CALL_KEY, ["response_id"]),
            list(CALL_KEY),
            "left",
        )
        .groupBy("request_id")
        .agg(
            *to_aliased_columns(
                n_chunks="count(*)",
                n_answered="count(response_id)",
                n_records="sum(n_records)",
                value_total="sum(value_total)",
            )
        )
    )
    return (
        requests.select("request_id")
        .join(totals, "request_id", "left")
        .fillna(0, ["n_chunks", "n_answered", "n_records"])
    )


def read_metric(
    source: ResponseSource,
    catalog: DataFrame,
    grid_id: int,
    metric_id: str,
    variant_pos: int,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Read one series over a date range as typed records, using the endpoint for its grain.

    Raises a ValueError with the reason if the request is invalid.
    """
    request = {
        "grid_id": grid_id,
        "metric_id": metric_id,
        "variant_pos": variant_pos,
        "start_date": start_date,
        "end_date": end_date,
    }
    requests = create_local_dataframe(
        catalog.sparkSession, [request], TABLE_SCHEMAS["extract_requests"]
    )
    resolved = resolve(requests, catalog).first()
    if resolved.outcome != "ok":
        raise ValueError(f"cannot serve {request}: {resolved.outcome}")
    attempts = source(plan_calls_for_requests(requests, catalog).select(*CALL_KEY))
    return parse_typed_records(answers(attempts), resolved.grain, ["grid_id"]).drop(
        "record_no"
    )
