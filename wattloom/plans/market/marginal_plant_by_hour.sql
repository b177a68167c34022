WITH bidders AS (
    SELECT grid_id, market_date, hour_no, entity_code, o.v AS offer, a.v AS available,
           sum(a.v) OVER (PARTITION BY grid_id, market_date, hour_no ORDER BY o.v, entity_code)
               AS stacked
    FROM $current_hours o JOIN $current_hours a USING (grid_id, entity_code, market_date, hour_no)
    WHERE o.dataset = 'precio_oferta_despacho' AND o.v IS NOT NULL
      AND a.dataset = 'disponibilidad_real' AND a.v > 0
)
SELECT grid_id, market_date, hour_no, demand, count(entity_code) AS n_bidders,
       coalesce(sum(available), 0) AS offered_power,
       first(entity_code ORDER BY offer, entity_code) FILTER (stacked >= demand) AS marginal_code,
       min(offer) FILTER (stacked >= demand) AS marginal_offer
FROM (SELECT grid_id, market_date, hour_no, v AS demand FROM $current_hours
      WHERE dataset = 'dema_real' AND entity_code = 'Sistema' AND v > 0)
LEFT JOIN bidders USING (grid_id, market_date, hour_no)
GROUP BY ALL
