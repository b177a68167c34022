WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY grid_id, market_date) AS n_predictions
    FROM $complete_pairs
    QUALIFY row_number() OVER (PARTITION BY grid_id, market_date
                               ORDER BY abs(miss) DESC, predicted) = 1
)
SELECT grid_id,
       row_number() OVER (PARTITION BY grid_id ORDER BY abs(miss) DESC, market_date)::INT
           AS error_rank,
       market_date, actual AS real_value, predicted AS predicted_value, abs(miss) AS abs_error,
       n_predictions
FROM days QUALIFY error_rank <= 10
