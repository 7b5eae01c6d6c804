SELECT grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator, num, path
FROM ${staged_observations}
WHERE source_table IN ('fund_obs', 'holding_rows')
