SELECT grid_id, measure AS feature, count(*) AS n_pairs,
       count(*) FILTER ((l.v IS NULL) != (a.v IS NULL)) AS n_one_missing,
       count(*) FILTER (l.v != a.v) AS n_different, max(abs(l.v - a.v)) AS max_abs_diff
FROM (SELECT *, prediction_date AS moment FROM $logged_cells) l
JOIN (SELECT *, market_date::TIMESTAMP AS moment FROM $archive_cells) a
    USING (grid_id, moment, measure)
GROUP BY ALL
