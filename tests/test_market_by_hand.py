"""Market report tests with hand-computed results, covering ties, gaps and zero denominators."""

from datetime import date, datetime

from pytest import approx

from tests.support import DAY, NAN, daily, hourly, assign_reading_ids
from wattloom.plans.market import queries

OUTPUT = "generacion_planta_recurso"
SPOT = "precio_bolsa_nacional"
DEMAND = "dema_real"
FEBRUARY = date(2024, 2, 1)


def hours(dataset: str, entity_code: str, *values, day: date = DAY) -> dict:
    return hourly(0, dataset, list(values), entity_code=entity_code, market_date=day)


def value(dataset: str, amount: float | None, day: date) -> dict:
    return daily(0, dataset, amount, entity_code="a", market_date=day)


def make_plant(entity_code: str, **overrides) -> dict:
    return {
        "entity_code": entity_code,
        "grid_id": 1,
        "entity_kind": "Recurso",
    } | overrides


def test_generation_mix(on_rows):
    readings = assign_reading_ids(
        hours(OUTPUT, "a", 999),
        hours(OUTPUT, "a", 5, NAN, -1),
        hours(OUTPUT, "b", 2),
        hours(OUTPUT, "blank", 2),
        hours(OUTPUT, "unlisted"),
        hours(OUTPUT, "a", 3, -3, day=FEBRUARY),
    )
    technologies = {"a": " Hydro ", "b": "HYDRO", "blank": " "}
    entities = [
        make_plant(code, technology=tech) for code, tech in technologies.items()
    ]
    assert on_rows(
        queries.generation_mix_monthly,
        hourly_readings=readings,
        market_entities=entities,
    ) == [
        (1, DAY, "hydro", 2, 6, 0.75),
        (1, DAY, "unknown", 2, 2, 0.25),
        (1, FEBRUARY, "hydro", 1, 0, None),
    ]


def test_market_concentration(on_rows):
    generation_by_plant = {"a": 5, "b": -1, "Z": 4, "c": 2, "idle": 0, "pump": -7}
    readings = assign_reading_ids(
        *(hours(OUTPUT, code, energy) for code, energy in generation_by_plant.items()),
        hours(OUTPUT, "a", NAN, day=FEBRUARY),
    )
    entities = [
        make_plant("a", owner_code="firm"),
        make_plant("b", owner_code="firm"),
        make_plant("c"),
    ]
    assert on_rows(
        queries.market_concentration, hourly_readings=readings, market_entities=entities
    ) == [(1, DAY, 3, 10, approx(0.36), "Z", 0.4)]


def test_capacity_factor(on_rows):
    capacities = [
        (10, date(2020, 1, 1)),
        (0, DAY),
        (20, date(2024, 1, 2)),
        (99, date(2024, 1, 3)),
    ]
    readings = assign_reading_ids(
        hours(OUTPUT, "a", 30, NAN, 10),
        hours(OUTPUT, "a", 10, day=date(2024, 1, 2)),
        hours(OUTPUT, "unrated", 7),
    )
    capacity_readings = assign_reading_ids(
        *(value("capacidad_efectiva_neta", *entry) for entry in capacities)
    )
    tables = {"hourly_readings": readings, "daily_readings": capacity_readings}
    assert on_rows(queries.plant_capacity_factor, **tables) == [
        (1, "a", DAY, 0, 3, 50, 40, 1.25),
        (1, "unrated", DAY, 1, 0, 0, 0, None),
    ]


def test_thermal_intensity(on_rows):
    readings = assign_reading_ids(
        hours(OUTPUT, "a", 1000, 0, 3000, 500),
        hours("consumo_combustible_MBTU", "a", 10, 99, 0, NAN),
        hours(OUTPUT, "b", 500),
        hours("emisiones_CO2eq", "b", 2, 8),
        hours(OUTPUT, "hydro", 5),
    )
    assert on_rows(queries.thermal_plant_intensity, hourly_readings=readings) == [
        (1, "a", DAY, 2, 0, 2.5, None),
        (1, "b", DAY, 0, 1, None, 4),
    ]


def test_dispatch_deviation(on_rows):
    readings = assign_reading_ids(
        hours(OUTPUT, "a", 5, 1, 4, 9, NAN),
        hours("generacion_ideal_planta_recurso", "a", 2, 3, 4, None, 7),
        hours(OUTPUT, "alone", 1),
    )
    deviations = on_rows(queries.dispatch_deviation, hourly_readings=readings)
    assert deviations == [(1, "a", DAY, 3, 1, 3, 2, 9)]


def test_marginal_plant(on_rows):
    bids = {
        "b": (7, 5),
        "a": (7, 5),
        "paid": (-1, 2),
        "down": (0, 0),
        "silent": (NAN, 50),
    }
    readings = assign_reading_ids(
        hours(DEMAND, "Sistema", 7, 8, 13, 0, 1),
        *(
            hours("precio_oferta_despacho", code, *[bid[0]] * 4)
            for code, bid in bids.items()
        ),
        *(
            hours("disponibilidad_real", code, *[bid[1]] * 4)
            for code, bid in bids.items()
        ),
    )
    assert on_rows(queries.marginal_plant_by_hour, hourly_readings=readings) == [
        (1, DAY, 1, 7, 3, 12, "a", 7),
        (1, DAY, 2, 8, 3, 12, "b", 7),
        (1, DAY, 3, 13, 3, 12, None, None),
        (1, DAY, 5, 1, 0, 0, None, None),
    ]


def test_spot_value(on_rows):
    readings = assign_reading_ids(
        hours(SPOT, "Sistema", 10, -2, NAN),
        hours(OUTPUT, "a", 3, 1, 6),
        hours("dema_real_agente", "firm", 1, -1),
        hours(OUTPUT, "a", 4, day=FEBRUARY),
    )
    assert on_rows(queries.spot_value_by_entity, hourly_readings=readings) == [
        (1, "dema_real_agente", "firm", DAY, 0, 0, 12, None),
        (1, OUTPUT, "a", DAY, 4, 6, 28, 7),
        (1, OUTPUT, "a", FEBRUARY, 0, 4, 0, None),
    ]


def test_price_profile(on_rows):
    readings = assign_reading_ids(
        hours(SPOT, "Sistema", 2, 9, NAN, 9, 4),
        hours(DEMAND, "Sistema", 3, 1, 5, 0, -1),
        hours(SPOT, "Sistema", 5, day=FEBRUARY),
    )
    assert on_rows(queries.monthly_price_profile, hourly_readings=readings) == [
        (1, DAY, 4, 6, 2, 4, 9, 9, datetime(2024, 1, 1, 1), 3.75),
        (1, FEBRUARY, 1, 5, 5, 5, 5, 5, datetime(2024, 2, 1), None),
    ]


def test_hydrology(on_rows):
    flow_datasets = ("aportes_caudal", "aportes_caudal_media_historica")
    amounts_by_day = {1: (1, 4), 2: (9, 4), 3: (5, 0), 4: (NAN, 4)}
    readings = assign_reading_ids(
        *(
            value(dataset, amount, date(2024, 1, day))
            for day, amounts in amounts_by_day.items()
            for dataset, amount in zip(flow_datasets, amounts)
        )
    )
    flows = on_rows(queries.hydrology_monthly, daily_readings=readings)
    assert flows == [(1, "a", "flow", DAY, 2, 1.25, 0.25, 2.25)]
