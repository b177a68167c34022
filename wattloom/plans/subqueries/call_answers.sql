-- The newest usable attempt at each call.
SELECT * FROM $usable_responses
QUALIFY response_id = max(response_id) OVER (
    PARTITION BY grid_id, endpoint, metric_id, entity_kind, start_date, end_date)
