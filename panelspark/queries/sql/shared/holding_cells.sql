SELECT DISTINCT *
FROM (SELECT *, ${period_end} AS obs_date FROM holding_rows)
UNPIVOT (num FOR indicator IN (shares, market_value, weight, locked_shares))
WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL AND obs_date IS NOT NULL
  AND stock_id IS NOT NULL AND stock_name IS NOT NULL AND NOT isnan(num)
