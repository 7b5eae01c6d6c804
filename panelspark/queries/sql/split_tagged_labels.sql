SELECT DISTINCT path, sheet_no, row_no, col_no, indicator, obs_date, grain FROM ${labelled_cells}
