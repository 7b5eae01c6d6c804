SELECT snapshot_id, grain,
       count(DISTINCT (fund_id, fund_name, stock_id, stock_name, obs_date))
           FILTER (indicator IS NOT NULL) AS n_rows,
       count(DISTINCT indicator) AS n_indicators, count(indicator) AS n_cells,
       recency = 1 AS is_newest
FROM (
    SELECT *, unnest(
        ['stock_static', 'stock_series', 'fund_static', 'fund_series', 'fund_holdings']) AS grain
    FROM ${finished_runs}
)
LEFT JOIN snapshot_cells USING (snapshot_id, grain)
GROUP BY ALL
