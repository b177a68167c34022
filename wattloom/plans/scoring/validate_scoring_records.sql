WITH requests AS (
    SELECT DISTINCT request_id, $well_formed_body AS document
    FROM scoring_requests
), records AS (
    SELECT request_id, unnest(range(json_array_length(document)::INT))::INT AS record_no,
           unnest(json_extract(document, '$[*]')) AS record
    FROM requests WHERE json_type(document) = 'ARRAY'
), fields AS (
    SELECT request_id, record_no, place, name, json_extract_string(record, '$.' || name) AS text
    FROM (SELECT *, unnest(range(15)) AS place, unnest(['Date'] || $wire_names) AS name
          FROM records)
), checked AS (
    SELECT *, coalesce(if(name = 'Date',
        regexp_full_match(text, $iso_day) AND try_cast(text AS DATE) IS NOT NULL,
        regexp_full_match(text, $decimal_text)), false) AS is_good
    FROM fields
)
SELECT request_id, record_no, bool_and(is_good) AS is_valid,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (NOT is_good), '') AS bad_fields
FROM checked GROUP BY ALL
UNION ALL
SELECT request_id, -1, false, 'body' FROM requests WHERE json_type(document) != 'ARRAY'
