"""Convert API responses into the readings tables used by the feature, quality and market jobs."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.operators.versions import get_latest_records
from wattloom.schema import CALL_KEY, READING_KEY
from wattloom.sources.responses import classify_responses, parse_typed_records

_DIGEST = "md5(concat_ws('|', response_id, market_date, entity_code))"
_READING_ID = f"shiftrightunsigned(bigint(conv(left({_DIGEST}, 16), 16, -10)), 1)"


def _find_successors(responses: DataFrame) -> DataFrame:
    """Return usable responses that have a `successor`: the next usable response to the same call."""
    window = f"PARTITION BY {', '.join(CALL_KEY)} ORDER BY response_id"
    return (
        classify_responses(responses)
        .filter("problem IS NULL")
        .selectExpr(
            "response_id",
            f"lead(struct(response_id, fetched_at)) OVER ({window}) AS successor",
        )
        .filter("successor IS NOT NULL")
    )


def responses_to_readings(
    responses: DataFrame, catalog: DataFrame, grain: str
) -> DataFrame:
    """Convert responses to readings for the catalog's datasets at `grain` ('hourly' or 'daily').

    All usable responses are included, so a refetch corrects the previous fetch, and any record it
    omits gets a tombstone (a reading with null values). Records are deduplicated by series, date
    and fetch time, keeping the last. The reading id is a hash of the response, date and entity, so
    rerunning the extraction produces exact duplicates rather than new versions. Records without a
    valid date or an entity code are dropped.
    """
    datasets = catalog.filter(f"grain = '{grain}' AND dataset IS NOT NULL")
    dataset_lookup = datasets.groupBy("metric_id", "entity_kind").agg(
        *to_aliased_columns(dataset="min(dataset)")
    )
    ok_responses = responses.filter(f"endpoint = '{grain}' AND http_status = 200").join(
        dataset_lookup, ["metric_id", "entity_kind"]
    )
    records = parse_typed_records(
        ok_responses, grain, ["response_id", "grid_id", "dataset", "fetched_at"]
    )
    order_cols = ["response_id", "record_no"]
    dedup_key = [*READING_KEY, "fetched_at"]
    value_cols = [
        name for name in records.columns if name not in (*dedup_key, *order_cols)
    ]

    # Also emit a tombstone under the successor response. It sorts first, so a resent record overrides it.
    record_and_tombstone = """array(struct(response_id, fetched_at, record_no),
        struct(successor.response_id, successor.fetched_at, -1 AS record_no))"""
    versions = (
        records.filter("market_date IS NOT NULL AND entity_code IS NOT NULL")
        .join(_find_successors(ok_responses), "response_id", "left")
        .selectExpr(*READING_KEY, *value_cols, f"inline({record_and_tombstone})")
        .filter("response_id IS NOT NULL")
        .selectExpr(
            *dedup_key,
            *order_cols,
            *(f"if(record_no < 0, NULL, {v}) AS {v}" for v in value_cols),
        )
    )
    return get_latest_records(versions, dedup_key, order_cols).selectExpr(
        f"{_READING_ID} AS reading_id", *dedup_key, *value_cols
    )
