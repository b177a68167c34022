-- Responses with status 200 and a well-formed body that holds an Items array.
SELECT * EXCLUDE (body, document), json_extract(document, '$.Items[*]') AS items
FROM (SELECT *, $well_formed_body AS document FROM api_responses)
WHERE http_status = 200 AND json_type(document, '$.Items') = 'ARRAY'
