WITH last_words AS (
    FROM $complete_pairs
    QUALIFY row_number() OVER (PARTITION BY run_id, grid_id, market_date
                               ORDER BY logged_at DESC, predicted DESC) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_days,
       sqrt(avg(a.miss * a.miss)) AS rmse_a, sqrt(avg(b.miss * b.miss)) AS rmse_b,
       count(*) FILTER (abs(a.miss) < abs(b.miss)) AS n_a_closer,
       count(*) FILTER (abs(b.miss) < abs(a.miss)) AS n_b_closer
FROM last_words a JOIN last_words b USING (grid_id, market_date)
WHERE a.run_id < b.run_id GROUP BY ALL
