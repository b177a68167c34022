WITH RECURSIVE records AS (
    SELECT metric_id, entity_kind, day_text, record
    FROM $response_records WHERE endpoint IN ('hourly', 'daily')
), fields AS (
    SELECT metric_id, entity_kind, NULL::VARCHAR AS column_name, record AS field FROM records
    UNION ALL
    SELECT metric_id, entity_kind, concat_ws('_', column_name, name),
           json_extract(field, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(field)) AS name FROM fields WHERE json_type(field) = 'OBJECT')
), cells AS (
    SELECT metric_id, entity_kind, column_name, json_extract_string(field, '$') AS text
    FROM fields WHERE column_name IS NOT NULL AND json_type(field) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT metric_id, entity_kind, 'Date', day_text FROM records
)
SELECT metric_id, entity_kind, column_name, n_rows, count(nullif(text, '')) AS n_filled
FROM cells
JOIN (SELECT metric_id, entity_kind, count(*) AS n_rows FROM records GROUP BY ALL)
    USING (metric_id, entity_kind)
GROUP BY ALL
