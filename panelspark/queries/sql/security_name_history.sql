SELECT entity_type, entity_id, entity_name, min(exported_at) AS first_seen,
       max(exported_at) AS last_seen, count(DISTINCT path) AS n_files,
       row_number() OVER (entity ORDER BY max(exported_at) DESC, entity_name) = 1 AS is_current
FROM (
    SELECT 'stock', stock_id, stock_name, path, exported_at FROM stock_obs
    UNION ALL
    SELECT 'fund', fund_id, fund_name, path, exported_at FROM fund_obs
) AS seen(entity_type, entity_id, entity_name, path, exported_at)
WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL
GROUP BY entity_type, entity_id, entity_name
WINDOW entity AS (PARTITION BY entity_type, entity_id)
QUALIFY count(*) OVER entity > 1
