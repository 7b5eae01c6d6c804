SELECT path, sheet_no, row_no, indicator, num
FROM holding_rows
UNPIVOT (num FOR indicator IN (shares, market_value, weight, locked_shares))
WHERE NOT isnan(num)
