"""The prediction log."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import literal
from wattloom.functions.values import start_of_day
from wattloom.models.boosting import predict
from wattloom.models.registry import ServedModel, utc_now
from wattloom.schema import FEATURES, PREDICTION
from wattloom.sources.database import DatabaseTable
from wattloom.sources.stored import StoredTable

PredictionLog = StoredTable | DatabaseTable

# Identify the source of a logged row: either a request record or a replay set row.
_LINEAGE_COLUMNS = {
    "request_id": "bigint",
    "record_no": "int",
    "batch": "bigint",
    "row_no": "bigint",
}


def score_and_log(
    features_df: DataFrame,
    served_model: ServedModel,
    log: PredictionLog,
    load_id: str | None = None,
) -> DataFrame:
    """Score feature rows, append them to the log atomically, and return the logged rows.

    `prediction_date` is the market day, not the scoring time. Rescored rows are appended again
    unless the log already contains their `load_id`.
    """
    lineage_exprs = (
        name if name in features_df.columns else f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in _LINEAGE_COLUMNS.items()
    )
    predictions_df = predict(served_model.model, features_df, PREDICTION).selectExpr(
        "grid_id",
        f"{start_of_day('market_date')} AS prediction_date",
        *FEATURES,
        PREDICTION,
        f"{literal(served_model.run_id)} AS run_id",
        f"TIMESTAMP_NTZ'{utc_now()}' AS logged_at",
        *lineage_exprs,
    )
    return log.append(predictions_df, load_id)
