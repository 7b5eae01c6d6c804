WITH known AS ${month_end_values},
months AS (
    SELECT stock_id, indicator, last_day(unnest(generate_series(
        date_trunc('month', min(month_end)), max(month_end), INTERVAL 1 MONTH))) AS month_end
    FROM known
    GROUP BY stock_id, indicator
)
SELECT stock_id, indicator, month_end, num, source_date,
       date_diff('month', source_date, month_end) AS months_stale
FROM months
ASOF JOIN known USING (stock_id, indicator, month_end)
