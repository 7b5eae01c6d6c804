WITH levels AS (
    SELECT 'stock' AS kind, stock_id AS id, month_end, num
    FROM ${positive_month_end_values}
    WHERE indicator = 'close'
    UNION ALL
    SELECT 'fund', fund_id, last_day(obs_date), arg_max(num, obs_date)
    FROM ${fund_readings}
    WHERE indicator = 'nav' AND num > 0
    GROUP BY ALL
),
gains AS (
    SELECT kind, id, this.month_end, this.num / earlier.num - 1 AS y
    FROM levels AS this
    JOIN levels AS earlier USING (kind, id)
    WHERE this.month_end = last_day(earlier.month_end + 1)
)
SELECT id AS fund_id, count(*) AS n_months,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM gains
JOIN (SELECT month_end, median(y) AS x FROM gains WHERE kind = 'stock' GROUP BY ALL)
    USING (month_end)
WHERE kind = 'fund'
GROUP BY ALL
HAVING n_months >= 6
