"""Tests for API extraction and writing to the landing zone. All responses are synthetic."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    DAY,
    add_parquet_file,
    make_hourly_body,
    make_response,
    table,
    to_sorted_tuples,
)
from wattloom.home import Home
from wattloom.plans.extraction import queries
from wattloom.plans.extraction.backfill import Period, backfill
from wattloom.plans.extraction.landing import land_lists, plan_list_calls
from wattloom.plans.extraction.requests import read_metric
from wattloom.schema import CALL_KEY
from wattloom.sources.catalog import builtin_catalog
from wattloom.sources.landing import LandingFolder
from wattloom.sources.responses import answers, recorded, filter_unusable_responses
from wattloom.sources.service import HttpTransport, LiveService, RetryPolicy
from wattloom.sources.stored import StoredTable

NO_BACKOFF = RetryPolicy(max_attempts=3, first_pause_seconds=0)
LAST_OF_JANUARY = {"start_date": date(2024, 1, 31), "end_date": date(2024, 1, 31)}
FEBRUARY = {"start_date": date(2024, 2, 1), "end_date": date(2024, 2, 29)}


def read_landed_records(landing: LandingFolder, dataset: str) -> list[dict]:
    return [
        json.loads(line)
        for (line,) in to_sorted_tuples(landing.read_lines([dataset]), "line")
    ]


def test_builtin_catalog_is_complete(spark):
    rows = builtin_catalog(spark).collect()
    assert Counter(row.grain for row in rows) == {
        "hourly": 32,
        "daily": 25,
        "annual": 1,
    }
    assert len({row.metric_id for row in rows}) == 44
    assert len({row.dataset for row in rows if row.dataset}) == 27


def test_classifies_failed_and_malformed_responses(spark):
    rows = [
        make_response(1, make_hourly_body()),
        make_response(2, make_hourly_body(), http_status=500),
        make_response(3, None, http_status=None),
        make_response(4, '{"Items": ['),
        make_response(5, {"Message": "Nothing"}),
    ]
    responses = table(spark, "api_responses", rows)
    expected = {2: "failed", 3: "failed", 4: "malformed", 5: "malformed"}
    assert (
        dict(
            to_sorted_tuples(
                filter_unusable_responses(responses), "response_id", "problem"
            )
        )
        == expected
    )
    assert to_sorted_tuples(answers(responses), "response_id") == [(1,)]


def test_read_metric_selects_endpoint_by_grain(spark):
    daily_body = {
        "Items": [
            {"Date": "2024-01-01", "DailyEntities": [{"Code": "S", "Value": "3"}]}
        ]
    }
    rows = [
        make_response(1, daily_body, endpoint="daily", metric_id="PrecEsca"),
        make_response(2, make_hourly_body({"Hour01": 1})),
        make_response(
            3, make_hourly_body({"Hour01": "2"}, day="2024-01-31"), **LAST_OF_JANUARY
        ),
    ]
    source = recorded(table(spark, "api_responses", rows))
    catalog = builtin_catalog(spark)
    january = (DAY, date(2024, 1, 31))
    assert to_sorted_tuples(
        read_metric(source, catalog, 1, "PrecEsca", 0, *january)
    ) == [(1, DAY, "S", 3)]
    generation = read_metric(source, catalog, 1, "Gene", 0, *january)
    assert to_sorted_tuples(generation, "market_date", "values_hour01") == list(
        zip(january, [1, 2])
    )
    with pytest.raises(ValueError, match="unknown_variant"):
        read_metric(source, catalog, 1, "DispoReal", 1, *january)


def test_interrupted_backfill_resumes_without_refetching_or_duplicates(spark, tmp_path):
    schema_drift_values = {"Hour01": "2", "Audit": {"By": "x"}}
    rows = [
        make_response(1, make_hourly_body({"Hour01": 5})),
        make_response(2, make_hourly_body({"Hour01": 1, "Hour02": None})),
        make_response(
            3, make_hourly_body(schema_drift_values, day="2024-02-03"), **FEBRUARY
        ),
    ]
    responses = table(spark, "api_responses", rows)
    home = Home(spark, str(tmp_path))
    landing = home.landing
    landing.write_lines(
        spark.sql("""SELECT 'dema_real' AS dataset, '{"old": 1}' AS line""")
    )
    requested_dates = []

    def run_backfill(fail_in_february: bool):
        def source(calls):
            start_dates = [
                day
                for (day,) in to_sorted_tuples(
                    calls.filter("metric_id = 'Gene'"), "start_date"
                )
            ]
            if fail_in_february and FEBRUARY["start_date"] in start_dates:
                raise ConnectionError
            requested_dates.extend(start_dates)
            return recorded(responses)(calls)

        return backfill(
            source,
            builtin_catalog(spark),
            responses,
            Period(2024, 2024, end_month=2),
            home,
            datasets=["generacion_sistema", "dema_real"],
        )

    with pytest.raises(ConnectionError):
        run_backfill(fail_in_february=True)
    requested_dates.clear()
    report = run_backfill(fail_in_february=False)

    assert requested_dates == [date(2024, 1, 31), date(2024, 2, 1)]
    stats = to_sorted_tuples(
        report, "dataset", "n_chunks", "n_unanswered", "n_records", "value_total"
    )
    assert stats == [("dema_real", 3, 3, 0, None), ("generacion_sistema", 3, 1, 2, 3)]
    common_fields = {"grid_id": 1, "Values_Hour02": None}
    assert read_landed_records(landing, "generacion_sistema") == [
        common_fields
        | {"Date": "2024-01-01", "Values_Hour01": 1, "Values_Audit_By": None},
        common_fields
        | {"Date": "2024-02-03", "Values_Hour01": "2", "Values_Audit_By": "x"},
    ]
    assert read_landed_records(landing, "dema_real") == []
    assert home.table("unanswered_chunks").read().count() == 4


def test_backfill_query_resumes_from_interrupted_month(spark, tmp_path, monkeypatch):
    def make_chunk_response(response_id: int, start: date, end: date, **values) -> dict:
        body = make_hourly_body({"Hour01": response_id} | values)
        return make_response(response_id, body, start_date=start, end_date=end)

    def run_backfill(
        *new_responses: dict, fail_in_month: int | None = None
    ) -> tuple[list[date], set]:
        requested_dates = []

        def make_spy_source(responses):
            def source(calls):
                requested_dates.extend(
                    day for (day,) in to_sorted_tuples(calls, "start_date")
                )
                if fail_in_month in {day.month for day in requested_dates}:
                    raise ConnectionError
                return recorded(responses)(calls)

            return source

        add_parquet_file(tmp_path, "api_responses", list(new_responses))
        monkeypatch.setattr(queries, "recorded", make_spy_source)
        queries.backfill_metric_series(spark, str(tmp_path), str(tmp_path))
        return requested_dates, set(tmp_path.glob("landing/*/month=2024-0[12]/part-*"))

    catalog = builtin_catalog(spark).filter("dataset = 'generacion_sistema'")
    add_parquet_file(tmp_path, "metric_catalog", catalog.toArrow())
    march = date(2024, 3, 1)
    last_of_march = date(2024, 3, 31)
    april = date(2024, 4, 1)
    jan_feb_ranges = [
        (DAY, date(2024, 1, 30)),
        LAST_OF_JANUARY.values(),
        FEBRUARY.values(),
    ]
    with pytest.raises(ConnectionError):
        run_backfill(
            *(
                make_chunk_response(i, *bounds)
                for i, bounds in enumerate(jan_feb_ranges)
            ),
            fail_in_month=3,
        )
    requested_dates, jan_feb_files = run_backfill()
    assert requested_dates == [march, last_of_march, april] and jan_feb_files
    assert (
        run_backfill(make_chunk_response(3, march, date(2024, 3, 30)))[1]
        == jan_feb_files
    )

    requested_dates, _ = run_backfill(
        make_chunk_response(4, april, date(2024, 4, 30), Note="new")
    )
    records = read_landed_records(
        Home(spark, str(tmp_path)).landing, "generacion_sistema"
    )
    assert requested_dates == [last_of_march, april]
    assert sorted(
        (record["Values_Hour01"], record["Values_Note"]) for record in records
    ) == [
        *((i, None) for i in range(4)),
        (4, "new"),
    ]


def test_full_backfill_makes_expected_number_of_calls(spark, tmp_path):
    empty_source = recorded(table(spark, "api_responses", []))
    grids = spark.sql("SELECT 1L AS grid_id")
    expected = {
        "dema_real": 272,
        "emisiones_CO2eq": 139,
        "capacidad_efectiva_neta": 5_234,
    }
    home = Home(spark, str(tmp_path))
    period = Period(2010, 2024, end_month=4)
    report = backfill(
        empty_source, builtin_catalog(spark), grids, period, home, list(expected), 200
    )
    assert dict(to_sorted_tuples(report, "dataset", "n_unanswered")) == expected


def test_backfill_rejects_empty_period_and_unknown_dataset(spark):
    with pytest.raises(ValueError, match="no month"):
        Period(2024, 2023)
    with pytest.raises(ValueError, match="nonesuch"):
        backfill(
            None, builtin_catalog(spark), None, Period(2024, 2024), None, ["nonesuch"]
        )


def test_land_lists_preserves_all_fields(spark, tmp_path):
    records = [
        {"Id": "R", "Values": {"Code": "007", "Name": None}},
        {"Values": {"Length": " Ñ "}},
    ]
    call = {
        "endpoint": "lists",
        "metric_id": "ListadoRios",
        "start_date": None,
        "end_date": None,
    }
    body = {"Items": [{"ListEntities": records}]}
    responses = table(spark, "api_responses", [make_response(1, body, **call)])
    landing = LandingFolder(spark, str(tmp_path))
    result = land_lists(
        recorded(responses)(plan_list_calls(responses)), responses, landing
    )

    defaults = {"grid_id": 1} | dict.fromkeys(
        ["Id", "Values.Code", "Values.Name", "Values.Length"]
    )
    assert read_landed_records(landing, "listado_rios") == [
        defaults | {"Id": "R", "Values.Code": "007"},
        defaults | {"Values.Length": " Ñ "},
    ]
    assert list(landing.datasets()) == ["listado_rios"]
    assert result.unanswered.count() == 5


def test_live_service_limits_retries_and_logs_every_attempt(spark, tmp_path):
    ok_response = (200, json.dumps(make_hourly_body({"Hour01": 1})))
    responses_by_grid = {
        1: [ok_response],
        2: [(None, None), (200, '{"Items": ['), ok_response],
        3: [(503, ""), (429, ""), (500, ""), ok_response],
        4: [(404, "no such metric"), ok_response],
    }

    def transport(grid_id, _endpoint, _payload):
        return responses_by_grid[grid_id].pop(0)

    calls = [
        make_response(0, None, grid_id=grid_id) for grid_id in [*responses_by_grid, 1]
    ]
    calls = table(spark, "api_responses", calls).select(*CALL_KEY)
    service = LiveService(
        transport, StoredTable(spark, str(tmp_path)), NO_BACKOFF, connections=2
    )
    attempts = to_sorted_tuples(service(calls), "grid_id", "response_id", "http_status")
    statuses = {
        grid: [status for attempt_grid, _, status in attempts if attempt_grid == grid]
        for grid in responses_by_grid
    }
    assert statuses == {1: [200], 2: [None, 200, 200], 3: [503, 429, 500], 4: [404]}

    ((new_response_id,),) = to_sorted_tuples(
        service(calls.filter("grid_id = 1")), "response_id"
    )
    assert new_response_id > max(response_id for _, response_id, _ in attempts)
    assert to_sorted_tuples(answers(service.log.read()), "grid_id") == [(1,), (2,)]


def test_live_backfill_rerun_retries_only_failed_calls(spark, tmp_path):
    def make_failing_transport(failure_date: str):
        def transport(_grid_id, _endpoint, payload):
            item = {
                "Date": payload["StartDate"],
                "DailyEntities": [{"Code": "S", "Value": 1}],
            }
            return 500 if payload["StartDate"] == failure_date else 200, json.dumps(
                {"Items": [item]}
            )

        return transport

    home = Home(spark, str(tmp_path))
    grids = spark.sql("SELECT 1L AS grid_id")
    backfill_args = (
        builtin_catalog(spark),
        grids,
        Period(2024, 2024, 1),
        home,
        ["precio_escasez"],
    )
    for failure_date, n_unanswered, n_attempts in [
        ("2024-01-31", 1, 4),
        ("none", 0, 5),
    ]:
        service = LiveService(
            make_failing_transport(failure_date), home.responses, NO_BACKOFF, 2
        )
        assert backfill(service, *backfill_args).first().n_unanswered == n_unanswered
        assert home.responses.read().count() == n_attempts
    dates = [
        record["Date"] for record in read_landed_records(home.landing, "precio_escasez")
    ]
    assert dates == ["2024-01-01", "2024-01-31"]


def test_live_fetch_sends_all_planned_metric_and_list_calls(spark, tmp_path):
    request = {"grid_id": 1, "metric_id": "Gene", "variant_pos": 1, "start_date": DAY}
    requests = [
        request | {"request_id": n, "end_date": date(2024, 1, 31)} for n in (1, 2)
    ]
    add_parquet_file(tmp_path, "extract_requests", requests)
    add_parquet_file(tmp_path, "metric_catalog", builtin_catalog(spark).toArrow())

    def echo_request(_grid_id, endpoint, payload):
        return 200, json.dumps({"Items": [endpoint, payload]})

    responses = queries.fetch_live_metrics(spark, str(tmp_path), transport=echo_request)
    sent_calls = [
        json.loads(body)["Items"] for (body,) in to_sorted_tuples(responses, "body")
    ]
    base_payload = {"MetricId": "Gene", "Entity": "Recurso"}
    assert len(sent_calls) == 8
    assert [
        "hourly",
        base_payload | {"StartDate": "2024-01-01", "EndDate": "2024-01-30"},
    ] in sent_calls
    assert [
        "hourly",
        base_payload | {"StartDate": "2024-01-31", "EndDate": "2024-01-31"},
    ] in sent_calls
    assert ["lists", {"MetricId": "ListadoAGPE", "Entity": "Agente"}] in sent_calls


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse("ñ".encode()), (200, "ñ")),
        (urllib.error.HTTPError("", 503, "", {}, io.BytesIO(b"busy")), (503, "busy")),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("refused"), (None, None)),
    ],
)
def test_http_transport_maps_outcomes_to_status_and_body(
    monkeypatch, outcome, expected
):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.full_url) == (
            "POST",
            "https://example.org/7/daily",
        )
        assert (json.loads(request.data), timeout) == ({"MetricId": "Gene"}, 5)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(
        "https://example.org/{grid_id}/{endpoint}", timeout_seconds=5
    )
    assert transport(7, "daily", {"MetricId": "Gene"}) == expected
