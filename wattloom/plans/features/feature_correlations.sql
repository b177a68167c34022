SELECT grid_id, a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS n_days,
       CASE WHEN count(DISTINCT a.v) FILTER (b.v IS NOT NULL) > 1
             AND count(DISTINCT b.v) FILTER (a.v IS NOT NULL) > 1
            THEN corr(a.v, b.v) END AS correlation
FROM $archive_cells a JOIN $archive_cells b USING (grid_id, market_date)
WHERE list_position($measure_names, a.measure) < list_position($measure_names, b.measure)
GROUP BY ALL
