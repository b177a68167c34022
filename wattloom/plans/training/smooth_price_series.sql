WITH RECURSIVE days AS MATERIALIZED (
    SELECT grid_id, market_date, $price AS price,
           row_number() OVER (PARTITION BY grid_id ORDER BY market_date) AS step
    FROM feature_archive WHERE NOT isnan($price)
), levels AS (
    SELECT grid_id, market_date, price, step, unnest(range(1, 10)) / 10 AS alpha,
           NULL::DOUBLE AS forecast, price AS smoothed_level
    FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, alpha, smoothed_level, smoothed_level + alpha * (d.price - smoothed_level)
    FROM levels l JOIN days d ON d.grid_id = l.grid_id AND d.step = l.step + 1
), best AS (
    SELECT grid_id, alpha FROM levels GROUP BY grid_id, alpha
    QUALIFY row_number() OVER (PARTITION BY grid_id
                               ORDER BY sum((price - forecast) ** 2), alpha) = 1
)
SELECT grid_id, market_date, price, alpha, forecast, smoothed_level
FROM levels JOIN best USING (grid_id, alpha)
