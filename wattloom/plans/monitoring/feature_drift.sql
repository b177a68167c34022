WITH edges AS (
    SELECT measure, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT measure, list(v ORDER BY v) AS sorted FROM $archive_cells
          WHERE v IS NOT NULL GROUP BY ALL)
), history AS (
    SELECT measure, count(*) AS n_archive, histogram(len([e FOR e IN edges IF e < v])) AS usual
    FROM $archive_cells JOIN edges USING (measure) WHERE v IS NOT NULL GROUP BY ALL
), sent AS (
    SELECT measure, date_trunc('month', logged_at)::DATE AS month_start, count(*) AS n_logged,
           histogram(len([e FOR e IN edges IF e < v])) AS recent
    FROM $logged_cells JOIN edges USING (measure) WHERE v IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(recent[bin], 0) + 0.5::DOUBLE) / (n_logged + 5) AS p,
           (coalesce(usual[bin], 0) + 0.5::DOUBLE) / (n_archive + 5) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM sent JOIN history USING (measure))
)
SELECT measure AS feature, month_start, n_archive, n_logged, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
