SELECT path, sheet_no, row_no, col_no, obs_date, indicator, cell.*
FROM ${sheet_cells}
JOIN ${value_columns} USING (path, sheet_no, col_no)
WHERE layout <> 'summary' AND row_no >= if(layout = 'tagged', 3, 2)
