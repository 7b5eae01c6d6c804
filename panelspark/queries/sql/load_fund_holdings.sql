SELECT path, fund_id, fund_name, obs_date, stock_id, stock_name, indicator, num, text, ts, flag
FROM ${sound_observations}
WHERE loader = 'fund_holdings'
