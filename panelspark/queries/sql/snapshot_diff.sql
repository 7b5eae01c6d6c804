WITH cells AS (
    SELECT recency, cell,
           struct_pack(grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator) AS name
    FROM snapshot_cells
    JOIN ${finished_runs} USING (snapshot_id)
)
SELECT unnest(name),
       CASE WHEN o IS NULL THEN 'added' WHEN n IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       o.num AS old_num, o.text AS old_text, o.ts AS old_ts, o.flag AS old_flag,
       n.num AS new_num, n.text AS new_text, n.ts AS new_ts, n.flag AS new_flag
FROM (SELECT name, cell AS o FROM cells WHERE recency = 2)
FULL JOIN (SELECT name, cell AS n FROM cells WHERE recency = 1) USING (name)
WHERE o IS DISTINCT FROM n
