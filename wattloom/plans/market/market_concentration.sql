WITH owners AS (
    SELECT h.grid_id, month_start, coalesce(owner_code, entity_code) AS holder, sum(v) AS owned
    FROM $current_hours h LEFT JOIN market_entities e USING (entity_code)
    WHERE dataset = 'generacion_planta_recurso' GROUP BY ALL HAVING owned > 0
)
SELECT grid_id, month_start, count(*) AS n_owners, sum(owned) AS energy, sum(part * part) AS hhi,
       first(holder ORDER BY owned DESC, holder) AS top_owner, max(part) AS top_share
FROM (SELECT *, owned / sum(owned) OVER (PARTITION BY grid_id, month_start) AS part FROM owners)
GROUP BY ALL
