SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY fund_id, quarter_end), 0) AS share
FROM (
    SELECT fund_id, quarter_end, sector, count(*) AS n_positions, sum(weight) AS weight
    FROM ${positions}
    LEFT JOIN ${sectors} USING (stock_id)
    GROUP BY ALL
)
