-- The records of all usable responses, each with its day and its measures as a list.
WITH item_rows AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS item_no
    FROM $usable_responses
), item_parts AS (
    SELECT * EXCLUDE (item), item ->> 'Date' AS day_text, item ->> 'Code' AS item_code,
           CASE endpoint
               WHEN 'hourly' THEN json_extract(item, '$.HourlyEntities[*]')
               WHEN 'daily' THEN json_extract(item, '$.DailyEntities[*]')
               WHEN 'annual' THEN json_extract(item, '$.AnnualEntities[*]')
               WHEN 'lists' THEN json_extract(item, '$.ListEntities[*]')
           END AS records
    FROM item_rows
), record_rows AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, unnest(range(len(records))) AS place
    FROM item_parts
), with_texts AS (
    SELECT *, CASE endpoint
        WHEN 'hourly' THEN [json_extract_string(record, printf('$.Values.Hour%02d', h))
                            FOR h IN range(1, 25)]
        WHEN 'daily' THEN [json_extract_string(record, '$.Value')]
        ELSE [json_extract_string(record, '$.Values.Value')]
    END AS texts
    FROM record_rows
)
SELECT *,
       (row_number() OVER (PARTITION BY response_id ORDER BY item_no, place) - 1)::INT AS record_no,
       CASE WHEN regexp_full_match(day_text, $iso_day) THEN try_cast(day_text AS DATE) END
           AS market_date,
       [CASE WHEN regexp_full_match(t, $decimal_text) THEN t::DOUBLE END FOR t IN texts] AS measures
FROM with_texts
