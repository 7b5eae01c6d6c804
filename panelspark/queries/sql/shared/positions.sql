SELECT fund_id, quarter_end, stock_id,
       arg_min(shares, (path, sheet_no, row_no)) FILTER (NOT isnan(shares)) AS shares,
       arg_min(weight, (path, sheet_no, row_no)) FILTER (NOT isnan(weight)) AS weight
FROM (SELECT *, ${period_end} AS quarter_end FROM holding_rows)
WHERE fund_id IS NOT NULL AND quarter_end IS NOT NULL AND stock_id IS NOT NULL
GROUP BY ALL
