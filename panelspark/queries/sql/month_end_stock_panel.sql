SELECT stock_id, stock_name, last_day(obs_date) AS month_end,
       arg_max(num, obs_date) FILTER (indicator = 'close') AS close,
       arg_max(num, obs_date) FILTER (indicator = 'mkt_cap') AS mkt_cap,
       arg_max(num, obs_date) FILTER (indicator = 'pb') AS pb,
       arg_max(num, obs_date) FILTER (indicator = 'pe') AS pe,
       arg_max(num, obs_date) FILTER (indicator = 'turnover') AS turnover,
       arg_max(num, obs_date) FILTER (indicator = 'volume') AS volume
FROM ${stock_winners}
WHERE indicator IN ('close', 'mkt_cap', 'pb', 'pe', 'turnover', 'volume')
GROUP BY ALL
