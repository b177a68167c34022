"""Parse the market service's API responses.

Each response is one attempt at an API call. It is *usable* if its status is 200 and its body is
valid JSON with an `Items` array. The usable response with the highest `response_id` takes
precedence for each call. Each item contains an array of records under an endpoint-specific key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattloom.functions.documents import object_fields, parse_json_document
from wattloom.functions.hours import array_sum_or_null
from wattloom.functions.sql import array_of
from wattloom.functions.values import decimal_value, parse_iso_date, to_exact_int
from wattloom.operators.columns import with_column_evaluated_once, filter_within_bounds
from wattloom.operators.versions import get_latest_records
from wattloom.schema import CALL_KEY, HOUR_FIELDS, HOURS

# Takes API calls with the `CALL_KEY` columns and returns one response per attempt.
ResponseSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Envelope:
    """The response body schema of one endpoint.

    Fields are read as strings because a measure may arrive as a number or a decimal string.
    `measures` and `columns` are SQL expressions over `record` and its item's `parent` field.
    """

    array: str
    parent: str
    record_type: str
    measures: tuple[str, ...]
    columns: dict[str, str]


def _string_struct_ddl(*fields: str) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in fields)}>"


_HOUR_FIELD_PATHS = tuple(f"record.Values.{field}" for field in HOUR_FIELDS)

ENVELOPES = {
    "hourly": Envelope(
        array="HourlyEntities",
        parent="Date",
        record_type=f"struct<Values: {_string_struct_ddl('code', *HOUR_FIELDS)}>",
        measures=_HOUR_FIELD_PATHS,
        columns={
            "market_date": parse_iso_date("parent"),
            "entity_code": "record.Values.code",
            **dict(zip(HOURS, map(decimal_value, _HOUR_FIELD_PATHS))),
        },
    ),
    "daily": Envelope(
        array="DailyEntities",
        parent="Date",
        record_type=_string_struct_ddl("Code", "Value"),
        measures=("record.Value",),
        columns={
            "market_date": parse_iso_date("parent"),
            "entity_code": "record.Code",
            "daily_value": decimal_value("record.Value"),
        },
    ),
    "annual": Envelope(
        array="AnnualEntities",
        parent="Code",
        record_type=f"struct<Values: {_string_struct_ddl('Year', 'Month', 'Value')}>",
        measures=("record.Values.Value",),
        columns={
            "entity_code": "parent",
            "report_year": to_exact_int(decimal_value("record.Values.Year")),
            "report_month": to_exact_int(decimal_value("record.Values.Month")),
            "annual_value": decimal_value("record.Values.Value"),
        },
    ),
    "lists": Envelope(
        array="ListEntities",
        parent="Date",
        record_type=f"struct<Values: {_string_struct_ddl('Code', 'Name', 'Type', 'CompanyCode')}>",
        measures=(),
        columns={
            "entity_code": "record.Values.Code",
            "entity_name": "record.Values.Name",
            "entity_type": "record.Values.Type",
            "company_code": "record.Values.CompanyCode",
        },
    ),
}
SERIES_ENDPOINTS = ("hourly", "daily", "annual")


def _parse_items_expr(item_type: str) -> str:
    items = parse_json_document("body", f"array<{item_type}>", ".Items")
    return f"CASE WHEN http_status = 200 THEN {items} END"


def _map_records(envelope: Envelope, record_expr: str, untyped: bool = False) -> str:
    """Build SQL mapping each `item`'s `record`s to `record_expr`; null for unusable responses."""
    dtype = "variant" if untyped else envelope.record_type
    items = _parse_items_expr(
        f"struct<{envelope.parent}: string, {envelope.array}: array<{dtype}>>"
    )
    item_records = (
        f"coalesce(transform(item.{envelope.array}, record -> {record_expr}), array())"
    )
    return f"flatten(transform({items}, item -> {item_records}))"


def _case_by_endpoint(
    endpoints: Sequence[str], build_expr: Callable[[Envelope], str]
) -> str:
    cases = (
        f"WHEN '{endpoint}' THEN {build_expr(ENVELOPES[endpoint])}"
        for endpoint in endpoints
    )
    return f"CASE endpoint {' '.join(cases)} END"


def recorded(responses: DataFrame) -> ResponseSource:
    """Return a response source that replays previously recorded responses.

    The min/max bounds of each call key column are pushed down to the scan, so requesting one month
    or series avoids reading and shuffling unrelated response bodies.
    """

    def get_responses(calls: DataFrame) -> DataFrame:
        # Never broadcast calls: Spark's size estimate ignores the fan-out from ranges to calls.
        keys = calls.selectExpr(
            *(f"{name} AS wanted_{name}" for name in CALL_KEY)
        ).hint("merge")
        join_condition = " AND ".join(f"{name} <=> wanted_{name}" for name in CALL_KEY)
        pruned_responses = filter_within_bounds(responses, calls, CALL_KEY)
        return pruned_responses.join(keys, expr(join_condition), "left_semi")

    return get_responses


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `n_items` and `problem`: 'failed', 'malformed', or null if the response is usable."""
    n_items = f"array_size({_parse_items_expr(_string_struct_ddl('Date'))})"
    problem_expr = """CASE
        WHEN NOT (http_status <=> 200) THEN 'failed'
        WHEN n_items IS NULL THEN 'malformed'
    END AS problem"""
    return with_column_evaluated_once(responses, "n_items", n_items).selectExpr(
        "*", problem_expr
    )


def filter_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the failed and malformed responses, each with its `problem`."""
    return classify_responses(responses).filter("n_items IS NULL").drop("n_items")


def answers(responses: DataFrame, call_key: Sequence[str] = CALL_KEY) -> DataFrame:
    """Return the latest usable response for each call, omitting calls that have none."""
    usable = classify_responses(responses.filter("http_status = 200")).filter(
        "n_items IS NOT NULL"
    )
    return get_latest_records(
        usable.select(*responses.columns), call_key, ["response_id"]
    )


def parse_typed_records(
    responses: DataFrame, endpoint: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode an endpoint's usable responses into one row per record.

    Each row has the response's `keep_cols`, `record_no` (the zero-based position in the body) and
    the endpoint's typed columns.
    """
    envelope = ENVELOPES[endpoint]
    records = _map_records(
        envelope, f"struct(item.{envelope.parent} AS parent, record AS record)"
    )
    return (
        responses.filter(f"endpoint = '{endpoint}' AND http_status = 200")
        .selectExpr(*keep_cols, f"posexplode({records}) AS (record_no, entry)")
        .selectExpr(*keep_cols, "record_no", "entry.*")
        .selectExpr(
            *keep_cols,
            "record_no",
            *(f"{v} AS {k}" for k, v in envelope.columns.items()),
        )
    )


def parse_variant_records(
    responses: DataFrame, endpoint: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Like `parse_typed_records`, but `record` is a variant to distinguish strings from numbers."""
    records = _map_records(ENVELOPES[endpoint], "record", untyped=True)
    ok_responses = responses.filter(f"endpoint = '{endpoint}' AND http_status = 200")
    return ok_responses.selectExpr(
        *keep_cols, f"posexplode({records}) AS (record_no, record)"
    )


def parse_record_fields(
    responses: DataFrame,
    endpoints: Sequence[str],
    keep_cols: Sequence[str],
    with_parent: bool = True,
) -> DataFrame:
    """Return one row per record, with its contents in `fields`, an array of (key, variant value).

    `with_parent` prepends the parent item's date or code field.
    """

    def build_fields_expr(envelope: Envelope) -> str:
        fields = f"coalesce({object_fields('record')}, array())"
        if with_parent:
            value = f"CAST(item.{envelope.parent} AS variant)"
            parent = f"named_struct('key', '{envelope.parent}', 'value', {value})"
            fields = f"concat(array({parent}), {fields})"
        return _map_records(envelope, fields, untyped=True)

    return responses.selectExpr(
        *keep_cols,
        f"explode({_case_by_endpoint(endpoints, build_fields_expr)}) AS fields",
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the usable series responses with summary statistics, computed without a shuffle.

    Adds `n_records`, `first_date`, `last_date` and `value_total`, the sum of all measures.
    """

    def build_totals_expr(envelope: Envelope) -> str:
        values = (
            f"transform({array_of(envelope.measures)}, text -> {decimal_value('text')})"
        )
        day = parse_iso_date(f"item.{envelope.parent}")
        return _map_records(
            envelope, f"struct({day} AS day, {array_sum_or_null(values)} AS total)"
        )

    records = _case_by_endpoint(SERIES_ENDPOINTS, build_totals_expr)
    return (
        with_column_evaluated_once(
            responses.filter("http_status = 200"), "records", records
        )
        .filter("records IS NOT NULL")
        .selectExpr(
            *responses.columns,
            "CAST(array_size(records) AS bigint) AS n_records",
            "array_min(records.day) AS first_date",
            "array_max(records.day) AS last_date",
            f"{array_sum_or_null('records.total')} AS value_total",
        )
    )
