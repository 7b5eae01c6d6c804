WITH RECURSIVE cells AS MATERIALIZED (
    SELECT 'stock' AS entity_type, * RENAME (stock_id AS id, stock_name AS name)
    FROM stock_obs WHERE stock_id IS NOT NULL
    UNION ALL
    SELECT 'fund', * FROM fund_obs WHERE fund_id IS NOT NULL
),
readings AS MATERIALIZED (
    SELECT entity_type, id, obs_date, indicator, arg_min(num, ${source_order}) AS num
    FROM cells
    WHERE obs_date IS NOT NULL AND indicator IS NOT NULL AND NOT isnan(num)
    GROUP BY ALL
),
names AS MATERIALIZED (
    SELECT entity_type, id, name, max(exported_at) AS exported_at FROM cells GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.entity_type, a.id, b.id AS other
    FROM (
        SELECT DISTINCT entity_type, a.id, b.id AS other
        FROM names AS a JOIN names AS b USING (entity_type, name)
        WHERE a.id <> b.id
    ) AS pairs
    JOIN readings AS a USING (entity_type, id)
    JOIN readings AS b USING (entity_type, obs_date, indicator)
    WHERE b.id = pairs.other AND a.num <> 0 AND b.num <> 0
    GROUP BY ALL
    HAVING count(*) FILTER (a.num = b.num) > count(*) / 2
),
reached AS (
    SELECT entity_type, id, id AS other FROM names
    UNION
    SELECT reached.entity_type, reached.id, links.other
    FROM reached JOIN links ON reached.entity_type = links.entity_type AND reached.other = links.id
),
securities AS (
    SELECT reached.entity_type, reached.id,
           max(exported_at) FILTER (other = reached.id) AS last_export,
           first(other ORDER BY exported_at DESC, other) AS security_id,
           first(name ORDER BY exported_at DESC, name) FILTER (name IS NOT NULL) AS security_name
    FROM reached JOIN names ON reached.entity_type = names.entity_type AND other = names.id
    GROUP BY ALL
)
SELECT entity_type, security_id, security_name, obs_date, indicator, num, id AS source_id
FROM readings JOIN securities USING (entity_type, id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity_type, security_id, obs_date, indicator ORDER BY last_export DESC, id
)
