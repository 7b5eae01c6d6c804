SELECT path, sheet_no, row_no, col_no, exported_at, exported_at::DATE AS export_day FROM fund_obs
