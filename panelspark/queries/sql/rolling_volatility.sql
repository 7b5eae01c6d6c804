SELECT *, if(count(close) OVER recent = 20, avg(close) OVER recent, NULL) AS mean_20,
       if(count(log_return) OVER recent = 20, stddev_samp(log_return) OVER recent, NULL)
           AS volatility_20
FROM (
    SELECT stock_id, obs_date, num AS close,
           ln(num / lag(num) OVER (PARTITION BY stock_id ORDER BY obs_date)) AS log_return
    FROM ${stock_readings}
    WHERE indicator = 'close' AND num > 0
)
WINDOW recent AS (PARTITION BY stock_id ORDER BY obs_date ROWS 19 PRECEDING)
