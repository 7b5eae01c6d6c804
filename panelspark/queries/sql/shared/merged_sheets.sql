SELECT grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator,
       num, text, ts, flag, path
FROM ${sound_observations}
QUALIFY path = min(path) OVER (
    PARTITION BY grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator)
