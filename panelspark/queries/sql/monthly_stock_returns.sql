WITH readings AS ${stock_readings},
bars AS (
    SELECT stock_id, month_end, arg_min(num, obs_date) AS first_close,
           arg_max(num, obs_date) AS last_close, min(num) AS low, max(num) AS high,
           count(*) AS n_days
    FROM readings
    WHERE indicator = 'close' AND num > 0
    GROUP BY ALL
),
volumes AS (
    SELECT stock_id, month_end, sum(num) AS volume FROM readings
    WHERE indicator = 'volume'
    GROUP BY ALL
),
earlier AS (
    SELECT stock_id, last_day(month_end + 1) AS month_end, last_close AS previous FROM bars
)
SELECT bars.*, volume, last_close / previous - 1 AS month_return
FROM bars
LEFT JOIN volumes USING (stock_id, month_end)
LEFT JOIN earlier USING (stock_id, month_end)
