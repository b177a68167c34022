WITH indicators (indicator, observed, base) AS (VALUES
    ('reservoir_fill', 'volumen_util_energia_planta', 'capacidad_util_energia_embalse'),
    ('inflow', 'aportes_energia_sistema_rio', 'aportes_energia_rio_media_historica'),
    ('flow', 'aportes_caudal', 'aportes_caudal_media_historica')
)
SELECT grid_id, entity_code, indicator, date_trunc('month', market_date)::DATE AS month_start,
       count(*) AS n_days, sum(o.daily_value) / sum(b.daily_value) AS level_ratio,
       min(o.daily_value / b.daily_value) AS min_ratio,
       arg_max(o.daily_value / b.daily_value, market_date) AS last_ratio
FROM $current_daily o JOIN $current_daily b USING (grid_id, entity_code, market_date)
JOIN indicators ON o.dataset = observed AND b.dataset = base
WHERE o.daily_value IS NOT NULL AND b.daily_value > 0
GROUP BY ALL
