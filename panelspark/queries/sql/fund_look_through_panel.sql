SELECT fund_id, quarter_end, indicator, count(*) AS n_covered,
       sum(weight) / any_value(total) AS coverage, sum(weight * num) / sum(weight) AS weighted_mean
FROM (
    SELECT *, quarter_end AS month_end,
           sum(weight) OVER (PARTITION BY fund_id, quarter_end) AS total
    FROM ${positions}
    WHERE weight > 0
)
JOIN ${month_end_values} USING (stock_id, month_end)
GROUP BY ALL
