SELECT DISTINCT ON (grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator)
       grain, fund_id, fund_name, stock_id, stock_name, obs_date, indicator,
       num, text, ts, flag, path
FROM ${staged_observations}
ORDER BY path, source_table, sheet_no, row_no, col_no
