-- The last record of each series, day and time of fetching, with empty ones for omitted records.
WITH sent AS (
    SELECT response_id, record_no, grid_id, dataset, endpoint, market_date, fetched_at, measures,
           record ->> if(endpoint = 'daily', '$.Code', '$.Values.code') AS entity_code
    FROM $response_records JOIN metric_catalog USING (metric_id, entity_kind)
    WHERE endpoint = grain AND dataset IS NOT NULL
), successors AS (
    SELECT response_id, lead(response_id) OVER in_turn AS next_id,
           lead(fetched_at) OVER in_turn AS next_at
    FROM $usable_responses
    WINDOW in_turn AS (PARTITION BY grid_id, endpoint, metric_id, entity_kind, start_date, end_date
                       ORDER BY response_id)
), omitted AS (
    SELECT next_id, -1, grid_id, dataset, endpoint, market_date, next_at, NULL, entity_code
    FROM sent AS earlier JOIN successors USING (response_id)
    WHERE next_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM sent WHERE sent.response_id = next_id
        AND sent.market_date = earlier.market_date AND sent.entity_code = earlier.entity_code)
)
SELECT *, (('0x' || md5(concat_ws('|', response_id, market_date, entity_code))[:16])::UBIGINT >> 1)
          ::BIGINT AS reading_id
FROM (FROM sent UNION ALL FROM omitted)
WHERE entity_code IS NOT NULL AND market_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, grid_id, dataset, entity_code, market_date, fetched_at
                           ORDER BY response_id DESC, record_no DESC) = 1
