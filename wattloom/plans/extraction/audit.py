"""Audit API calls to find those that need to be retried."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import to_aliased_columns
from wattloom.schema import CALL_KEY
from wattloom.sources.responses import classify_responses


def audit_calls(responses: DataFrame) -> DataFrame:
    """Return each call's attempt counts and outcome: 'ok', 'empty' or 'refetch'.

    The latest usable response is chosen, even if a later attempt is unusable.
    """
    usable_id = "CASE WHEN problem IS NULL THEN response_id END"
    outcome = "CASE WHEN n_items IS NULL THEN 'refetch' WHEN n_items = 0 THEN 'empty' ELSE 'ok' END"
    return (
        classify_responses(responses)
        .groupBy(*CALL_KEY)
        .agg(
            *to_aliased_columns(
                first_response_id="min(response_id)",
                n_attempts="count(*)",
                n_failed="count_if(problem = 'failed')",
                n_malformed="count_if(problem = 'malformed')",
                chosen_response_id=f"max({usable_id})",
                n_items=f"max_by(n_items, {usable_id})",
            )
        )
        .selectExpr(
            "first_response_id", "* EXCEPT (first_response_id)", f"{outcome} AS outcome"
        )
    )
