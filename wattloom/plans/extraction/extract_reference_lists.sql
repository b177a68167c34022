SELECT grid_id, metric_id, entity_kind, record_no,
       record ->> '$.Values.Code' AS entity_code, record ->> '$.Values.Name' AS entity_name,
       record ->> '$.Values.Type' AS entity_type, record ->> '$.Values.CompanyCode' AS company_code
FROM $response_records
WHERE response_id IN (
    SELECT max(response_id) FROM $usable_responses WHERE endpoint = 'lists'
    GROUP BY grid_id, metric_id, entity_kind
)
