SELECT fund_id, obs_date, indicator, ${quarter_end} AS quarter_end,
       arg_min(num, ${source_order}) AS num
FROM fund_obs
WHERE fund_id IS NOT NULL AND obs_date IS NOT NULL AND indicator IS NOT NULL AND NOT isnan(num)
GROUP BY ALL
