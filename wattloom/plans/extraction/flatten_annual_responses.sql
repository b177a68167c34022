WITH annual AS (
    SELECT *, [CASE WHEN regexp_full_match(t, $decimal_text) THEN t::DOUBLE END
               FOR t IN json_extract_string(record, ['$.Values.Year', '$.Values.Month'])] AS period
    FROM $response_records WHERE endpoint = 'annual'
)
SELECT response_id, record_no, grid_id, item_code AS entity_code,
       CASE WHEN period[1] % 1 = 0 THEN try_cast(period[1] AS INT) END AS report_year,
       CASE WHEN period[2] % 1 = 0 THEN try_cast(period[2] AS INT) END AS report_month,
       measures[1] AS annual_value
FROM annual
