"""Compare the API's entity lists with the register and track their change history."""

from pyspark.sql import DataFrame

from wattloom.functions.documents import json_text
from wattloom.functions.sql import constant_literal, to_aliased_columns
from wattloom.operators.align import distinct_keys
from wattloom.operators.versions import get_latest_records
from wattloom.plans.extraction.landing import LIST_KEY
from wattloom.session import materialize_as_parquet
from wattloom.sources.inputs import ensure_min_partitions
from wattloom.sources.responses import (
    answers,
    classify_responses,
    parse_typed_records,
    parse_variant_records,
)

# Maps each reference list to its entity kind in the register.
ENTITY_KIND_BY_LIST = {
    "ListadoRecursos": "Recurso",
    "ListadoRios": "Rio",
    "ListadoEmbalses": "Embalse",
    "ListadoAgentes": "Agente",
    "ListadoAGPE": "Autogenerador",
}
_ENTITY_KEY = ["grid_id", "entity_kind", "entity_code"]
# Maps each tracked attribute column to its source field in a list record.
_ATTRIBUTE_FIELDS = {
    "entity_name": "Name",
    "entity_type": "Type",
    "company_code": "CompanyCode",
}


def detect_entity_changes(responses: DataFrame, entities: DataFrame) -> DataFrame:
    """Compare the latest lists with the register; `status` is 'new', 'unlisted', 'changed' or 'same'.

    The last record per entity code is used. Its null fields are not treated as changes, nor are
    differences in a name's case or surrounding spaces. If a grid's list is empty or has no usable
    response, its entities of that kind are excluded rather than marked as unlisted.
    """
    latest_responses = answers(responses.filter("endpoint = 'lists'"), LIST_KEY)
    records = parse_typed_records(latest_responses, "lists", LIST_KEY).selectExpr(
        "grid_id",
        f"{constant_literal(ENTITY_KIND_BY_LIST, 'map<string, string>')}[metric_id] AS entity_kind",
        "entity_code",
        "entity_name AS listed_name",
        "company_code AS listed_owner",
        "struct(entity_kind, record_no) AS place",
    )
    listed = get_latest_records(
        records.dropna(subset=_ENTITY_KEY), _ENTITY_KEY, ["place"]
    )
    listed_kinds = distinct_keys(listed, ["grid_id", "entity_kind"])
    registered = entities.join(
        listed_kinds, listed_kinds.columns, "left_semi"
    ).selectExpr(
        *_ENTITY_KEY,
        "entity_name AS registered_name",
        "owner_code AS registered_owner",
        "1 AS known",
    )
    status = """CASE
        WHEN known IS NULL THEN 'new'
        WHEN place IS NULL THEN 'unlisted'
        WHEN lower(trim(coalesce(listed_name, registered_name))) <=> lower(trim(registered_name))
         AND coalesce(listed_owner, registered_owner) <=> registered_owner THEN 'same'
        ELSE 'changed'
    END AS status"""
    return listed.join(registered, _ENTITY_KEY, "full").selectExpr(
        *_ENTITY_KEY,
        status,
        "registered_name",
        "listed_name",
        "registered_owner",
        "listed_owner",
    )


def entity_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive snapshots in which an entity is unchanged.

    Each usable response is a snapshot (edition) of a list, and a snapshot missing the entity closes
    its version. `valid_to` is the fetch time of the first snapshot after the version, or null.
    Within a snapshot, the last record per entity code is used; non-string fields become null. Each
    entity's window partition contains at most one row per snapshot.
    """
    lists = ensure_min_partitions(
        responses.filter("endpoint = 'lists' AND http_status = 200")
    )
    window = f"OVER (PARTITION BY {', '.join(LIST_KEY)} ORDER BY response_id)"
    snapshots = materialize_as_parquet(
        classify_responses(lists)
        .filter("problem IS NULL")
        .selectExpr(
            "response_id",
            *LIST_KEY,
            "fetched_at",
            f"row_number() {window} AS edition_no",
            f"lead(fetched_at) {window} AS replaced_at",
        )
    )
    field_exprs = {
        name: json_text(f"variant_get(record, '$.Values.{field}')")
        for name, field in ({"entity_code": "Code"} | _ATTRIBUTE_FIELDS).items()
    }
    records = parse_variant_records(lists, "lists", ["response_id"])
    records = records.select(
        "response_id", "record_no", *to_aliased_columns(**field_exprs)
    )
    valid_records = records.dropna(subset="entity_code")
    deduplicated = get_latest_records(
        valid_records, ["response_id", "entity_code"], ["record_no"]
    )

    # Gaps and islands: `edition_no` minus the row number is constant across consecutive unchanged snapshots.
    history_key = [*LIST_KEY, "entity_code"]
    state_row_no = f"row_number() OVER (PARTITION BY {', '.join([*history_key, *_ATTRIBUTE_FIELDS])} ORDER BY edition_no)"
    validity_aggs = {
        "n_editions": "count(*)",
        "valid_from": "min_by(fetched_at, edition_no)",
        "valid_to": "max_by(replaced_at, edition_no)",
    }
    version_no = f"row_number() OVER (PARTITION BY {', '.join(history_key)} ORDER BY first_edition)"
    return (
        deduplicated.join(snapshots, "response_id")
        .repartition(*history_key)
        .selectExpr("*", f"edition_no - {state_row_no} AS run")
        .groupBy(*history_key, *_ATTRIBUTE_FIELDS, "run")
        .agg(*to_aliased_columns(first_edition="min(edition_no)", **validity_aggs))
        .selectExpr(
            *history_key,
            f"{version_no} AS version_no",
            *_ATTRIBUTE_FIELDS,
            *validity_aggs,
        )
    )
