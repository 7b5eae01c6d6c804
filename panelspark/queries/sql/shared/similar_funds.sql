WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY fund_id, quarter_end) AS n_stocks FROM ${positions}
)
SELECT quarter_end, a.fund_id AS fund_a, b.fund_id AS fund_b, count(*) AS n_shared,
       max(a.n_stocks + b.n_stocks) - count(*) AS n_either
FROM lists AS a
JOIN lists AS b USING (quarter_end, stock_id)
GROUP BY ALL
HAVING 5 * n_shared >= 3 * n_either
