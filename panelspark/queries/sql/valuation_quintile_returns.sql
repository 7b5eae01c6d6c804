WITH levels AS ${positive_month_end_values},
fifths AS (
    SELECT stock_id, month_end,
           1 + 5 * (rank() OVER (peers ORDER BY num) - 1) // count(*) OVER peers AS quintile
    FROM levels
    WHERE indicator = 'pb'
    WINDOW peers AS (PARTITION BY month_end)
),
gains AS (
    SELECT stock_id, this.month_end, later.num / this.num - 1 AS gain
    FROM levels AS this
    JOIN levels AS later USING (stock_id, indicator)
    WHERE indicator = 'close' AND later.month_end = last_day(this.month_end + 1)
)
SELECT month_end, quintile, count(*) AS n_stocks, count(gain) AS n_returns,
       avg(gain) AS mean_return, median(gain) AS median_return
FROM fifths
LEFT JOIN gains USING (stock_id, month_end)
GROUP BY ALL
