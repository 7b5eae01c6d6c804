SELECT quarter_end, fund_type,
       row_number() OVER (peers ORDER BY fund_return DESC, fund_id) AS place,
       fund_id, fund_return, count(*) OVER peers AS n_peers
FROM ${reported_returns}
LEFT JOIN ${fund_types} USING (fund_id)
WINDOW peers AS (PARTITION BY quarter_end, fund_type)
QUALIFY place <= 10
