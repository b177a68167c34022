"""Column names, keys and table schemas shared by every job."""

# The fifteen daily measures in table order. Stored tables and scoring clients depend on these
# exact spellings, "comsumo" included.
MEASURES = (
    "generacion_sistema_daily",
    "generacion_ideal_sistema_daily",
    "perdidas_sistema_daily",
    "volumen_util_energia_sistema_daily",
    "emisiones_sistema_daily",
    "aportes_energia_sistema_daily",
    "aportes_energia_mediahist_sistema_daily",
    "capacidad_util_energia_sistema_daily",
    "demanda_real_sistema_daily",
    "exportaciones_sistema_daily",
    "importaciones_sistema_daily",
    "precio_bolsa_sistema_daily",
    "precio_escasez_sistema_daily",
    "comsumo_combustible_daily",
    "disponibilidad_real_daily",
)
PRICE = "precio_bolsa_sistema_daily"
PREDICTION = f"predicted_{PRICE}"
FEATURES = tuple(name for name in MEASURES if name != PRICE)

# Feature column -> field name in the scoring payload. One field name contains an uppercase letter.
WIRE_NAMES = {name: name.replace("mediahist", "mediaHist") for name in FEATURES}

HOURS_PER_DAY = 24
HOUR_FIELDS = tuple(f"Hour{hour:02}" for hour in range(1, HOURS_PER_DAY + 1))
HOURS = tuple(f"values_{field.lower()}" for field in HOUR_FIELDS)

# Entity code for grid-level readings.
GRID_ENTITY_CODE = "Sistema"

GRID_DAY_KEY = ("grid_id", "market_date")
ENTITY_DAY_KEY = ("grid_id", "entity_code", "market_date")
SERIES_KEY = ("grid_id", "dataset", "entity_code")
READING_KEY = (*SERIES_KEY, "market_date")
READING_VERSION = ("fetched_at", "reading_id")
CALL_KEY = ("grid_id", "endpoint", "metric_id", "entity_kind", "start_date", "end_date")


def _double_columns_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in column_names)


_READING_BASE_SCHEMA = (
    "reading_id bigint, grid_id bigint, dataset string, entity_code string, market_date date, "
    "fetched_at timestamp_ntz"
)

RUN_PARAMS = "array<struct<param_name: string, param_value: string>>"

TABLE_SCHEMAS = {
    "metric_catalog": (
        "metric_id string, variant_pos int, variant_no int, metric_label string, "
        "entity_kind string, grain string, dataset string"
    ),
    "market_entities": (
        "entity_code string, grid_id bigint, entity_kind string, entity_name string, "
        "technology string, owner_code string"
    ),
    "extract_requests": (
        "request_id bigint, grid_id bigint, metric_id string, variant_pos int, start_date date, "
        "end_date date"
    ),
    "api_responses": (
        "response_id bigint, grid_id bigint, endpoint string, metric_id string, "
        "entity_kind string, start_date date, end_date date, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "landed_lines": "line_id bigint, file_path string, line_text string",
    "hourly_readings": f"{_READING_BASE_SCHEMA}, {_double_columns_ddl(HOURS)}",
    "daily_readings": f"{_READING_BASE_SCHEMA}, daily_value double",
    "feature_archive": f"grid_id bigint, market_date date, {_double_columns_ddl(MEASURES)}",
    "scoring_requests": "request_id bigint, grid_id bigint, received_at timestamp_ntz, body string",
    "model_runs": (
        "run_id string, experiment string, run_name string, started_at timestamp_ntz, "
        f"run_status string, params {RUN_PARAMS}, mse double, rmse double, r2 double, "
        "model_path string"
    ),
    "prediction_log": (
        f"grid_id bigint, prediction_date timestamp_ntz, {_double_columns_ddl(FEATURES)}, "
        f"{PREDICTION} double, run_id string, logged_at timestamp_ntz"
    ),
}
