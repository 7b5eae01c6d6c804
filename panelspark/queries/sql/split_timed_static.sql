SELECT path, sheet_no, row_no, col_no, indicator, obs_date,
       if(obs_date IS NULL, 'static', 'timed') AS side
FROM ${labelled_cells}
WHERE grain IS NOT NULL
