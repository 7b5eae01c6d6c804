SELECT stock_id, indicator, month_end, arg_max(num, obs_date) AS num
FROM ${stock_readings}
WHERE num > 0
GROUP BY ALL
