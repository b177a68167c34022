WITH kinds (metric_id, kind) AS (VALUES
    ('ListadoRecursos', 'Recurso'), ('ListadoRios', 'Rio'), ('ListadoEmbalses', 'Embalse'),
    ('ListadoAgentes', 'Agente'), ('ListadoAGPE', 'Autogenerador')
), listed AS (
    SELECT grid_id, kind, entity_code, entity_name AS listed_name, company_code AS listed_owner,
           true AS is_listed
    FROM $extract_reference_lists JOIN kinds USING (metric_id)
    WHERE entity_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grid_id, kind, entity_code
                               ORDER BY entity_kind DESC, record_no DESC) = 1
), registered AS (
    SELECT grid_id, entity_kind AS kind, entity_code, entity_name AS registered_name,
           owner_code AS registered_owner, true AS is_registered
    FROM market_entities WHERE (grid_id, entity_kind) IN (SELECT (grid_id, kind) FROM listed)
)
SELECT grid_id, kind AS entity_kind, entity_code,
       CASE WHEN is_registered IS NULL THEN 'new'
            WHEN is_listed IS NULL THEN 'unlisted'
            WHEN lower(trim(coalesce(listed_name, registered_name)))
                 IS DISTINCT FROM lower(trim(registered_name))
              OR coalesce(listed_owner, registered_owner) IS DISTINCT FROM registered_owner
                THEN 'changed'
            ELSE 'same' END AS status,
       registered_name, listed_name, registered_owner, listed_owner
FROM listed FULL JOIN registered USING (grid_id, kind, entity_code)
