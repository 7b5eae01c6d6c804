SELECT path, sheet_no, row_no, col_no, obs_date, last_day(obs_date) AS month_end FROM fund_obs
