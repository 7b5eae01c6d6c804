-- The sheets of routed files, with their layout and the first reason not to fit it.
WITH shapes AS (
    SELECT path, sheet_no, ${loader} AS loader, max(len(cells)) AS width, max(row_no) AS last_row
    FROM sheet_rows
    GROUP BY path, sheet_no
),
layouts(layout, n_keys, filler, data_from) AS (
    VALUES ('series', 3, 0, 2), ('tagged', 2, 0, 3), ('summary', 2, 3, 3), ('holdings', 5, 2, 2)
),
headers AS (
    SELECT path, sheet_no, min(col_no) AS first_label,
           bool_or(col_no = 0 AND cell.text = '代码') AS has_code
    FROM ${sheet_cells}
    WHERE row_no = 1
    GROUP BY ALL
)
SELECT *, CASE
    WHEN last_row < if(layout = 'summary', 2, 1) THEN 'no_header'
    WHEN width < n_keys + filler THEN 'too_narrow'
    WHEN layout IN ('series', 'tagged') AND first_label < if(loader = 'fund_series', 1, n_keys)
        THEN 'labelled_key'
    WHEN layout = 'holdings' AND has_code IS NOT TRUE THEN 'no_code_header'
END AS problem
FROM shapes
JOIN layouts ON layout = split_part(loader, '_', 2)
LEFT JOIN headers USING (path, sheet_no)
