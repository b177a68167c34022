"""Build a copy of the sample tables with extra edge cases. All injected bad data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    NAN,
    add_parquet_file,
    make_hourly_body,
    make_response,
    make_scoring_record,
    make_scoring_request,
)
from wattloom.schema import FEATURES, HOURS, MEASURES, PREDICTION, TABLE_SCHEMAS

FIRST_NEW_ID = 2**53 + 1
EDGE_CASE_VALUES = [
    7,
    -2.5,
    1e21,
    "007",
    ".5",
    "5.",
    "+1E-3",
    "12F",
    " 1",
    "1\n",
    "NaN",
    "",
    True,
    [1],
]
NON_NULLABLE_COLUMNS = {
    f"{name}_sistema_daily" for name in ("emisiones", "exportaciones", "importaciones")
}


def _inject_missing_values(
    row: dict, columns, rng: random.Random, probability: float, fill_values
) -> dict:
    return row | {
        name: rng.choice(fill_values) for name in columns if rng.random() < probability
    }


def _readings(rows: list[dict], value_columns, rng: random.Random) -> list[dict]:
    fill_values = [None, NAN, 0.0, -3.0]
    corrections = [
        _inject_missing_values(
            row,
            value_columns,
            rng,
            rng.choice([0, 0.3, 1]),
            fill_values[: rng.choice([2, 4])],
        )
        | {
            "fetched_at": row["fetched_at"]
            + timedelta(seconds=rng.choice([-9, 0, 0.6, 9e5]))
        }
        for row in rng.sample(rows, 400) + [rows[0]] * 300
    ]
    pre_epoch_rows = [
        row | {"market_date": date(1969, 12, 30)} for row in rng.sample(rows, 2)
    ]
    unknown_entity_rows = [
        row | {"entity_code": "Ñ 1"} for row in rng.sample(rows, 100)
    ]
    unknown_grid_rows = [row | {"grid_id": -1} for row in rng.sample(rows, 100)]
    new_rows = corrections + pre_epoch_rows + unknown_entity_rows + unknown_grid_rows
    new_rows = [
        row | {"reading_id": FIRST_NEW_ID + i} for i, row in enumerate(new_rows)
    ]
    return rows + new_rows + new_rows[::7] + [rows[1]] * 500


def _responses(rows: list[dict]) -> list[dict]:
    hours = {
        f"Hour{hour:02}": value for hour, value in enumerate(EDGE_CASE_VALUES, start=1)
    }
    deeply_nested = {
        "a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": None, "j": 1}}}}}}}},
        "none": {},
    }
    valid_body = json.dumps(make_hourly_body({"code": "104F", **hours}))
    bodies = [
        valid_body,
        f" {valid_body}\n",
        f"{valid_body} and more",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        valid_body.replace("-2.5", "NaN"),
        f"[{valid_body}]",
        {"items": []},
        {"Items": {"Date": "2024-01-01"}},
        {"Items": None},
        {"Items": []},
        {
            "Items": [
                None,
                3,
                {"HourlyEntities": "none"},
                {"HourlyEntities": [None, 1, {}]},
            ]
        },
        make_hourly_body({"Hour01": 1}, day={"year": 2024}),
        make_hourly_body(
            {"Code": "X", "hour01": 1, "Hour02": 2, "Extra": deeply_nested}
        ),
        *(
            make_hourly_body({"Hour01": 1}, day=day)
            for day in ("2024-02-30", "2024-1-1", 20240101)
        ),
    ]
    new_rows = [
        make_response(10**6 + i, body, grid_id=100 + i) for i, body in enumerate(bodies)
    ]
    annual_entities = [
        {"Values": {"Year": v, "Month": "3.0", "Value": v}} for v in EDGE_CASE_VALUES
    ]
    list_entities = [
        {"Values": {"Code": "007", "Name": ' Ñu "x" '}},
        {},
        {"Values": None},
    ]
    null_dates = {"start_date": None, "end_date": None}
    return [
        *rows,
        *new_rows,
        make_response(
            -1,
            {"Items": [{"Code": "01", "AnnualEntities": annual_entities}]},
            endpoint="annual",
        ),
        make_response(
            -2,
            {"Items": [{"ListEntities": list_entities}] * 2},
            endpoint="lists",
            **null_dates,
        ),
        make_response(-3, valid_body, **null_dates),
        make_response(-4, make_hourly_body({"Hour01": 9}), **null_dates),
    ]


def _add_landed_line_edge_cases(rows: list[dict]) -> list[dict]:
    key = {
        "grid_id": 1,
        "Date": "2023-11-01",
        "Code": "Sistema",
        "Values_code": "Sistema",
    }
    overrides = [
        {"grid_id": "1"},
        {"grid_id": 1.0},
        {"Code": 5, "Values_code": 5},
        {"Date": "2023"},
    ]
    overrides += [
        {"Value": value, "Values_Hour01": value} for value in EDGE_CASE_VALUES
    ]
    texts = [json.dumps(key | override) for override in overrides] + [
        "{}",
        "[]",
        "null",
        " \t",
        "{} {}",
    ]
    lines = [
        (file, text)
        for file in ("dema_real.json", "precio_escasez.json")
        for text in texts
    ]
    edge_case_fields = {
        "a.b": "007",
        "A.b": "2024-02-29",
        "it's `${x}`": "",
        "mixed": "2024-01-01",
    }
    lines += [
        ("_odd name+[1]%20=.json", json.dumps(edge_case_fields)),
        (
            "_odd name+[1]%20=.json",
            '{"mixed": 1, "flag": true, "": 2, "dataset": {"a": 1}}',
        ),
        ("broken.json", '{"a": '),
        ("../outside.json", '{"a": 1}'),
    ]
    return rows + [
        {"line_id": FIRST_NEW_ID + i, "file_path": file, "line_text": text}
        for i, (file, text) in enumerate(lines)
    ]


def _add_archive_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    nullable_columns = [name for name in MEASURES if name not in NON_NULLABLE_COLUMNS]
    constant_rows = [
        dict.fromkeys(MEASURES, 0.1)
        | {"grid_id": -1, "market_date": date(1969, 12, 25) + offset}
        for offset in map(timedelta, range(12))
    ]
    return [
        _inject_missing_values(row, nullable_columns, rng, 0.02, [None, NAN])
        for row in rows
    ] + constant_rows


def _add_log_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    skewed_rows = [
        rows[5] | {"run_id": f"run{n % 9}", PREDICTION: 100.0 + n % 4}
        for n in range(400)
    ]
    constant_target_rows = [
        rows[0]
        | {
            "grid_id": -1,
            "prediction_date": datetime(1969, 12, 29 + i),
            "run_id": run_id,
        }
        | {PREDICTION: prediction}
        for run_id, prediction in (("exact", 0.1), ("off", 0.2))
        for i in range(3)
    ]
    rows_with_missing = [
        _inject_missing_values(row, [*FEATURES, PREDICTION], rng, 0.03, [None, NAN])
        for row in rows
    ]
    return (
        rows_with_missing
        + skewed_rows
        + constant_target_rows
        + [rows[0] | {"grid_id": -2}]
    )


def _add_request_edge_cases(rows: list[dict]) -> list[dict]:
    bodies = [
        [make_scoring_record(value) for value in EDGE_CASE_VALUES],
        [make_scoring_record(), None, 3, [], make_scoring_record(Date="2023-02-29")],
        json.dumps([make_scoring_record()]) + "]",
        [],
        "null",
    ]
    new_rows = [
        make_scoring_request(FIRST_NEW_ID + i, body) for i, body in enumerate(bodies)
    ]
    return rows + new_rows + [rows[0]] * 100


def _add_run_edge_cases(rows: list[dict]) -> list[dict]:
    param = {"param_name": "max_depth", "param_value": "3"}
    params = [param, param, None, param | {"param_value": None}]
    tied_run = {"experiment": "tied", "mse": 1.0, "params": params}
    return rows + [
        *(rows[0] | tied_run | {"run_id": run_id} for run_id in ("b", "a", "É")),
        rows[0] | {"run_id": "nan", "experiment": "no metric", "mse": NAN},
    ]


def write_edge_case_copy(source: Path, target: Path) -> None:
    """Copy the input tables from `source` to `target` with edge cases added, two files per table."""
    rng = random.Random(7)
    transforms = {
        "hourly_readings": lambda rows: _readings(rows, HOURS, rng),
        "daily_readings": lambda rows: _readings(rows, ["daily_value"], rng),
        "api_responses": _responses,
        "landed_lines": _add_landed_line_edge_cases,
        "feature_archive": lambda rows: _add_archive_edge_cases(rows, rng),
        "prediction_log": lambda rows: _add_log_edge_cases(rows, rng),
        "scoring_requests": _add_request_edge_cases,
        "model_runs": _add_run_edge_cases,
    }
    for name in TABLE_SCHEMAS:
        rows = transforms.get(name, list)(
            pq.read_table(source / f"{name}.parquet").to_pylist()
        )
        rng.shuffle(rows)
        add_parquet_file(target, name, rows[::2])
        add_parquet_file(target, name, rows[1::2])
