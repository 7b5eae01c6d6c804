SELECT path, sheet_no, row_no, n_columns AS width, n_filled, text_0 AS first_text
FROM ${data_rows}
WHERE n_filled > 0
