SELECT stock_id, quarter_end, count(*) AS n_funds, count(*) / max(n_reports) AS fund_share,
       sum(shares) AS total_shares,
       first(fund_id ORDER BY shares DESC, fund_id) FILTER (shares IS NOT NULL) AS top_fund_id,
       rank() OVER (PARTITION BY quarter_end ORDER BY count(*) DESC) AS crowding_rank
FROM (
    SELECT *, count(DISTINCT fund_id) OVER (PARTITION BY quarter_end) AS n_reports FROM ${positions}
)
GROUP BY stock_id, quarter_end
