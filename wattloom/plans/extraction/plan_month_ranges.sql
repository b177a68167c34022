SELECT request_id, first_day::DATE AS month_start, last_day(first_day) AS month_end
FROM (
    SELECT request_id, unnest(generate_series(
        date_trunc('year', start_date), end_date::TIMESTAMP, INTERVAL 1 MONTH)) AS first_day
    FROM extract_requests WHERE start_date <= end_date
)
