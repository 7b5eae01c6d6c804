SELECT path, fund_id, fund_name, obs_date, indicator, num, text, ts, flag
FROM ${sound_observations}
WHERE loader = 'fund_series'
