SELECT path, sheet_no, row_no, col_no, obs_date, ${quarter_end} AS quarter_end FROM fund_obs
