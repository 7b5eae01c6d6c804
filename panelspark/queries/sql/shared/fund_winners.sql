SELECT DISTINCT ON (fund_id, fund_name, obs_date, indicator) *
FROM ${usable_fund_rows}
ORDER BY path, sheet_no, row_no, col_no
