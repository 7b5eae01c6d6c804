SELECT DISTINCT ON (stock_id, stock_name, obs_date, indicator) *
FROM ${usable_stock_rows}
ORDER BY path, sheet_no, row_no, col_no
