SELECT *, row_number() OVER (ORDER BY stock_id, stock_name, obs_date) AS row_index
FROM (SELECT stock_id, stock_name, obs_date, indicator, num FROM ${stock_winners})
PIVOT (max(num) FOR indicator IN ('close', 'mkt_cap', 'pb', 'pe', 'turnover', 'volume'))
WHERE coalesce(close, mkt_cap, pb, pe, turnover, volume) IS NOT NULL
