-- The non-blank lines of the files of the catalog's datasets, with their typed keys and measures.
WITH lines AS (
    SELECT line_id, dataset, grain,
           $well_formed_line AS line,
           if(grain = 'hourly', '$.Values_code', '$.Code') AS code_path
    FROM landed_lines
    JOIN (SELECT DISTINCT dataset, grain FROM metric_catalog) ON file_path = dataset || '.json'
    WHERE regexp_matches(line_text, '\S')
), with_texts AS (
    SELECT *, json_extract_string(line, '$.Date') AS day_text, CASE grain
        WHEN 'hourly' THEN [json_extract_string(line, printf('$.Values_Hour%02d', h))
                            FOR h IN range(1, 25)]
        ELSE [json_extract_string(line, '$.Value')]
    END AS texts
    FROM lines
)
SELECT line_id, dataset, grain, json_type(line) = 'OBJECT' AS is_object,
       CASE WHEN json_type(line, '$.grid_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(line, '$.grid_id') AS BIGINT) END AS grid_id,
       CASE WHEN json_type(line, code_path) = 'VARCHAR'
            THEN json_extract_string(line, code_path) END AS entity_code,
       CASE WHEN regexp_full_match(day_text, $iso_day) THEN try_cast(day_text AS DATE) END
           AS market_date,
       [CASE WHEN regexp_full_match(t, $decimal_text) THEN t::DOUBLE END FOR t IN texts] AS measures
FROM with_texts
