(grain LIKE '%static' OR obs_date IS NOT NULL)
AND (grain NOT IN ('fund_series', 'fund_holdings') OR (fund_id || fund_name) IS NOT NULL)
AND (grain NOT IN ('stock_series', 'fund_holdings') OR (stock_id || stock_name) IS NOT NULL)
