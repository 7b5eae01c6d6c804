SELECT path, stock_id, stock_name, obs_date, indicator, num, text, ts, flag
FROM ${sound_observations}
WHERE loader = 'stock_series'
