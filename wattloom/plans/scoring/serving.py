"""Model serving that accepts or rejects each scoring request as a whole."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.models.registry import ServedModel
from wattloom.plans.scoring.log import PredictionLog, score_and_log
from wattloom.plans.scoring.records import check_records
from wattloom.schema import PREDICTION, PRICE
from wattloom.session import checkpoint_to_shared_dir, materialize_as_parquet
from wattloom.sources.inputs import ensure_min_partitions
from wattloom.sources.stored import StoredTable


def serve(
    requests_df: DataFrame,
    served_model: ServedModel,
    log: PredictionLog,
    rejections_table: StoredTable,
    load_id: str | None = None,
) -> DataFrame:
    """Score and log requests whose records are all valid; append the rest to `rejections_table`.

    Returns one row per request with `accepted`, `n_logged` and `reply`, a JSON array in record
    order. Each `collect_list` is bounded by the size of the request body.
    """
    requests_df = materialize_as_parquet(requests_df.dropDuplicates(["request_id"]))
    records_df = checkpoint_to_shared_dir(
        check_records(ensure_min_partitions(requests_df))
    )
    errors_df = (
        records_df.filter("bad_fields != ''")
        .groupBy("request_id")
        .agg(
            *to_aliased_columns(
                reasons="sort_array(collect_list(struct(record_no, bad_fields)))"
            )
        )
    )
    rejected_df = rejections_table.append(
        requests_df.join(errors_df, "request_id"), load_id
    ).select("request_id")
    logged_df = score_and_log(
        records_df.join(rejected_df, "request_id", "left_anti"),
        served_model,
        log,
        load_id,
    )

    sorted_predictions_sql = f"sort_array(collect_list(struct(record_no, struct({PREDICTION} AS {PRICE}) AS it)))"
    responses_df = logged_df.groupBy("request_id").agg(
        *to_aliased_columns(
            n_logged="count(*)", reply=f"to_json({sorted_predictions_sql}.it)"
        )
    )
    return (
        requests_df.select("request_id")
        .join(rejected_df.selectExpr("*", "true AS is_rejected"), "request_id", "left")
        .join(responses_df, "request_id", "left")
        .selectExpr(
            "request_id",
            "is_rejected IS NULL AS accepted",
            "coalesce(n_logged, 0) AS n_logged",
            "CASE WHEN is_rejected IS NULL THEN coalesce(reply, '[]') END AS reply",
        )
    )
