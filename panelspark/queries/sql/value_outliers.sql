SELECT *, if(abs(num) > typical, 'high', 'low') AS direction
FROM (
    SELECT stock_id, obs_date, indicator, num, median(abs(num)) OVER peers AS typical,
           count(*) OVER peers AS n_readings
    FROM ${stock_readings}
    WINDOW peers AS (PARTITION BY stock_id, indicator, month_end)
)
WHERE n_readings >= 3 AND typical > 0 AND (abs(num) > 20 * typical OR abs(num) < typical / 20)
