path, sheet_no, row_no, col_no
