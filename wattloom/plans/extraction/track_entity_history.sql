WITH editions AS (
    SELECT response_id, row_number() OVER in_turn AS edition_no,
           lead(fetched_at) OVER in_turn AS replaced_at
    FROM $usable_responses WHERE endpoint = 'lists'
    WINDOW in_turn AS (PARTITION BY grid_id, metric_id, entity_kind ORDER BY response_id)
), held AS (
    SELECT *, state[1] AS entity_code
    FROM (SELECT *, [CASE WHEN json_type(field) = 'VARCHAR' THEN json_extract_string(field, '$') END
                     FOR field IN json_extract(record, ['$.Values.Code', '$.Values.Name',
                                               '$.Values.Type', '$.Values.CompanyCode'])] AS state
          FROM $response_records JOIN editions USING (response_id))
    WHERE entity_code IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY response_id, entity_code)
), marked AS (
    SELECT *, lag((edition_no + 1, state)) OVER (
        PARTITION BY grid_id, metric_id, entity_kind, entity_code ORDER BY edition_no
    ) IS DISTINCT FROM (edition_no, state) AS is_new
    FROM held
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (
        PARTITION BY grid_id, metric_id, entity_kind, entity_code ORDER BY edition_no
    )::INT AS version_no
    FROM marked
)
SELECT grid_id, metric_id, entity_kind, entity_code, version_no, state[2] AS entity_name,
       state[3] AS entity_type, state[4] AS company_code, count(*) AS n_editions,
       first(fetched_at ORDER BY edition_no) AS valid_from,
       last(replaced_at ORDER BY edition_no) AS valid_to
FROM numbered GROUP BY ALL
