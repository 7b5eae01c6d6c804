SELECT path, sheet_no, row_no, exported_at, fund_id, fund_name, period_label, stock_id, stock_name,
       locked_shares, market_value, shares, weight
FROM holding_rows
