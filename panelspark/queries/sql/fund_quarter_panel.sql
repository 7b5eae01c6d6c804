WITH facts AS (
    SELECT fund_id, quarter_end, arg_max(num, obs_date) FILTER (indicator = 'nav') AS nav,
           arg_max(num, obs_date) FILTER (indicator = 'net_assets') AS net_assets
    FROM ${fund_readings}
    WHERE indicator IN ('nav', 'net_assets')
    GROUP BY ALL
    UNION ALL BY NAME FROM ${reported_returns}
    UNION ALL BY NAME FROM ${peer_ranks}
    UNION ALL BY NAME FROM ${positions}
)
SELECT fund_id, quarter_end, fund_type, max(nav) AS nav, max(net_assets) AS net_assets,
       max(fund_return) AS fund_return, max(peer_rank) AS peer_rank,
       count(stock_id) AS n_positions, sum(weight) AS total_weight
FROM facts
LEFT JOIN ${fund_types} USING (fund_id)
GROUP BY ALL
