-- Each price's ratio to the stock's previous one; null for the first and for an implausible one.
SELECT stock_id, obs_date, if(ratio BETWEEN 0.5 AND 2, ratio, NULL) AS growth
FROM (
    SELECT *, num / lag(num) OVER (PARTITION BY stock_id ORDER BY obs_date) AS ratio
    FROM ${stock_readings}
    WHERE indicator = 'close' AND num > 0
)
