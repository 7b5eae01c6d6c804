SELECT path, sheet_no, row_no, indicator, fund_id, fund_name, obs_date, stock_id, stock_name, num
FROM ${holding_cells}
