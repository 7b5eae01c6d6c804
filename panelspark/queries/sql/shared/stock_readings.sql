SELECT stock_id, obs_date, indicator, last_day(obs_date) AS month_end,
       arg_min(num, ${source_order}) AS num
FROM stock_obs
WHERE stock_id IS NOT NULL AND obs_date IS NOT NULL AND indicator IS NOT NULL AND NOT isnan(num)
GROUP BY ALL
