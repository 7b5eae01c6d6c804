SELECT grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator, cell.*
FROM snapshot_cells
JOIN ${finished_runs} USING (snapshot_id)
WHERE recency = 1
