"""Data quality and extraction report tests on small synthetic inputs with hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.support import (
    DAY,
    MORNING,
    NAN,
    daily,
    hourly,
    make_hourly_body,
    assign_reading_ids,
    make_response,
    table,
    to_sorted_tuples,
)
from wattloom.plans.extraction import queries as extraction
from wattloom.plans.quality import queries as quality
from wattloom.plans.quality.checks import outliers

LATER = MORNING + timedelta(minutes=2)
RIVER_LIST_REQUEST = {
    "endpoint": "lists",
    "metric_id": "ListadoRios",
    "start_date": None,
    "end_date": None,
}


def catalog(grain: str) -> list[dict]:
    return [
        {"metric_id": "Gene", "entity_kind": "Sistema", "grain": grain, "dataset": "a"}
    ]


def make_list_snapshot(response_id: int, *records: dict, **overrides) -> dict:
    body = {"Items": [{"ListEntities": [{"Values": values} for values in records]}]}
    return make_response(
        response_id,
        body,
        **RIVER_LIST_REQUEST,
        fetched_at=MORNING + timedelta(response_id),
        **overrides,
    )


def test_gaps_are_interpolated_only_between_observed_days(on_rows):
    values = {0: NAN, 1: 0.0, 3: None, 4: 9.0, 5: None}
    readings = [
        daily(n, "a", v, market_date=DAY + timedelta(n)) for n, v in values.items()
    ]
    assert [
        row[4:] for row in on_rows(quality.fill_daily_gaps, daily_readings=readings)
    ] == [
        (None, "unknown"),
        (0, "observed"),
        (3, "interpolated"),
        (6, "interpolated"),
        (9, "observed"),
        (None, "unknown"),
    ]


def test_entity_gaps_in_same_grid_merge_into_one_refetch_call(on_rows):
    observed_days = [("x", 1), ("x", 3), ("y", 4), ("y", 7), ("z", 8), ("z", 9)]
    readings = assign_reading_ids(
        *(
            daily(0, "a", 1.0, entity_code=code, market_date=date(2024, 1, n))
            for code, n in observed_days
        )
    )
    tables = {
        "daily_readings": readings,
        "hourly_readings": [],
        "metric_catalog": catalog("daily"),
    }
    assert on_rows(quality.plan_refetch_calls, **tables) == [
        (1, "daily", "Gene", "Sistema", date(2024, 1, 2), date(2024, 1, 6))
    ]


def test_quality_profile(on_rows):
    readings = assign_reading_ids(
        hourly(0, "a", [-99]),
        hourly(0, "a", [-1, NAN, 4]),
        hourly(0, "a", [2] * 24, entity_code="x"),
        hourly(0, "b", [NAN]),
    )
    assert on_rows(
        quality.series_quality_profile, hourly_readings=readings + readings[:2]
    ) == [
        (1, "a", 5, 2, 2, 1, 2, 1, 0, 1, 1, -1, 4),
        (1, "b", 1, 0, 1, 0, 1, 1, 1, 0, 0, None, None),
    ]


def test_restatements(on_rows):
    original = hourly(9, "a", [1, None, 3])
    revisions = [
        hourly(2, "a", [1, NAN, 3], fetched_at=LATER),
        hourly(3, "a", [], fetched_at=LATER),
    ]
    assert on_rows(
        quality.restatement_history, hourly_readings=[original, *revisions, original]
    ) == [
        (2, "a", DAY, 9, 2, 120, 0, 4, 4, False),
        (3, "a", DAY, 2, 3, 0, 2, 4, 0, True),
    ]


def test_reconciliation(on_rows):
    readings = assign_reading_ids(
        hourly(0, "generacion_planta_recurso", [1, 2], entity_code="a"),
        hourly(0, "generacion_planta_recurso", [NAN], entity_code="b"),
        hourly(0, "generacion_sistema", [4]),
        hourly(0, "dema_real_agente", [5], entity_code="firm"),
        hourly(0, "dema_real", [1, -1]),
        hourly(0, "generacion_ideal_sistema", []),
    )
    assert on_rows(quality.reconcile_entities_with_grid, hourly_readings=readings) == [
        (1, DAY, "demand", 1, 5, 0, None),
        (1, DAY, "generation", 2, 3, 4, 0.75),
        (1, DAY, "ideal_generation", 0, None, None, None),
    ]


def test_outliers(on_rows):
    readings = assign_reading_ids(
        hourly(0, "spike", [-1, 21, NAN, *[2] * 18]),
        hourly(0, "tenfold", [20, *[2] * 19]),
        hourly(0, "idle", [500, *[0] * 19]),
        hourly(0, "short", [500, *[2] * 18]),
    )
    assert on_rows(quality.flag_reading_outliers, hourly_readings=readings) == [
        (1, "spike", "Sistema", DAY, 1, -1, 2, "negative"),
        (1, "spike", "Sistema", DAY, 2, 21, 2, "spike"),
    ]


@pytest.mark.parametrize("max_group_rows", [0, 2, 100])
def test_outliers_with_restatements_duplicates_and_null_keys(spark, max_group_rows):
    readings = assign_reading_ids(
        hourly(0, "corrected", [-1, 3], fetched_at=LATER),
        hourly(0, "corrected", [-2, 900]),
        hourly(0, "corrected", [-3, 900], fetched_at=None),
        hourly(0, "emptied", [-4]),
        hourly(0, "emptied", [NAN, None]),
        hourly(0, "undated", [None, -5], market_date=None),
        hourly(0, "undated", [7]),
        hourly(0, None, [-6]),
        hourly(0, "no grid", [-7], grid_id=None),
        *[hourly(0, "no entity", [-8], entity_code=None)] * 3,
    )
    df = table(spark, "hourly_readings", [*readings, readings[0]])
    assert to_sorted_tuples(outliers(df, max_group_rows=max_group_rows)) == [
        (1, "corrected", "Sistema", DAY, 1, -1, 3, "negative"),
        (1, "undated", "Sistema", None, 2, -5, 7, "negative"),
    ]
    assert outliers(
        table(spark, "hourly_readings", []), max_group_rows=max_group_rows
    ).isEmpty()


def test_service_call_audit(on_rows):
    responses = [
        make_response(1, make_hourly_body({})),
        make_response(2, {"Items": []}),
        make_response(3, '{"Items": ['),
        make_response(4, None, http_status=None, **RIVER_LIST_REQUEST),
        make_response(5, {"Other": 1}, **RIVER_LIST_REQUEST),
        make_response(6, make_hourly_body(), grid_id=2),
    ]
    audit = on_rows(extraction.audit_service_calls, api_responses=responses)
    assert [(row[0], *row[7:]) for row in audit] == [
        (1, 3, 0, 1, 2, 0, "empty"),
        (4, 2, 1, 1, None, None, "refetch"),
        (6, 1, 0, 0, 6, 1, "ok"),
    ]


def test_flatten_annual_responses(on_rows):
    loosely_typed = {"Year": "2022.0", "Month": 1.5, "Value": "1e2"}
    items = [
        {"Code": "007", "AnnualEntities": [{"Values": loosely_typed}]},
        {"Code": "none"},
        {
            "AnnualEntities": [
                {"Values": {"Year": 2023, "Month": "12", "Value": "N/D"}},
                None,
            ]
        },
    ]
    responses = [
        make_response(
            response_id, {"Items": items}, endpoint="annual", http_status=status
        )
        for response_id, status in enumerate((500, 200))
    ]
    assert on_rows(extraction.flatten_annual_responses, api_responses=responses) == [
        (1, 0, 1, "007", 2022, None, 100),
        (1, 1, 1, None, 2023, 12, None),
        (1, 2, 1, None, None, None, None),
    ]


@pytest.mark.parametrize("grain", ["hourly", "daily"])
def test_extraction_deduplicates_and_emits_nulls_for_omitted_records(on_rows, grain):
    def make_readings_response(id_offset: int, *records: tuple, **overrides) -> dict:
        entities = [
            {"Code": c, "Value": v, "Values": {"code": c, "Hour01": v}}
            for c, v in records
        ]
        item = {"Date": "2024-01-01", f"{grain.title()}Entities": entities}
        return make_response(
            2**63 - 9 + id_offset, {"Items": [item]}, endpoint=grain, **overrides
        )

    responses = [
        make_readings_response(1, ("x", 1), ("x", 1), ("y", 2)),
        make_readings_response(2, http_status=503),
        make_readings_response(3, ("x", 4), ("x", 5), fetched_at=LATER),
    ]
    query = getattr(extraction, f"extract_{grain}_readings")
    readings = on_rows(query, api_responses=responses, metric_catalog=catalog(grain))
    assert sorted((row[3], *row[5:7]) for row in readings) == [
        ("x", MORNING, 1),
        ("x", LATER, 5),
        ("y", MORNING, 2),
        ("y", LATER, None),
    ]
    assert len({row[0] for row in readings}) == 4
    initial_readings = on_rows(
        query, api_responses=responses[:1], metric_catalog=catalog(grain)
    )
    assert set(initial_readings) < set(readings)


def test_compare_lists_with_register(on_rows):
    records = [
        {"Code": "same", "Name": " ARA "},
        {"Code": "renamed", "Name": "Po"},
        {"Code": "new"},
    ]
    entities = [
        {"grid_id": 1, "entity_kind": kind, "entity_code": code, "entity_name": "Ara"}
        for kind, code in [
            ("Rio", "same"),
            ("Rio", "renamed"),
            ("Rio", "gone"),
            ("Agente", "firm"),
        ]
    ]
    tables = {
        "api_responses": [make_list_snapshot(1), make_list_snapshot(2, *records)],
        "market_entities": entities,
    }
    assert dict(
        row[2:4] for row in on_rows(extraction.compare_lists_with_register, **tables)
    ) == {
        "same": "same",
        "renamed": "changed",
        "new": "new",
        "gone": "unlisted",
    }


def test_entity_history(on_rows):
    river = {"Code": "01", "Name": "Ara"}
    snapshots = [
        make_list_snapshot(1, river, {"Code": 2}),
        make_list_snapshot(2, http_status=500),
        make_list_snapshot(3, river | {"Name": "draft"}, river | {"Type": 7}),
        make_list_snapshot(4),
        make_list_snapshot(5, river),
        make_list_snapshot(6, river | {"Name": "ara"}),
    ]
    history = on_rows(extraction.track_entity_history, api_responses=snapshots)
    fetched_at_by_id = {row["response_id"]: row["fetched_at"] for row in snapshots}
    assert [row[3:] for row in history] == [
        ("01", 1, "Ara", None, None, 2, fetched_at_by_id[1], fetched_at_by_id[4]),
        ("01", 2, "Ara", None, None, 1, fetched_at_by_id[5], fetched_at_by_id[6]),
        ("01", 3, "ara", None, None, 1, fetched_at_by_id[6], None),
    ]
