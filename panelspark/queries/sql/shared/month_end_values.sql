SELECT stock_id, indicator, month_end, arg_max(num, obs_date) AS num, max(obs_date) AS source_date
FROM ${stock_readings}
GROUP BY ALL
