-- The data rows of fitting sheets, with their key cells and whether they are kept.
WITH outlined AS (
    SELECT r.path, r.sheet_no, r.row_no, loader, layout, n_keys, width - filler AS n_columns,
           count(cell) AS n_filled,
           count(cell) FILTER (
               col_no < n_keys AND (cell.text IS NOT NULL OR (layout = 'holdings' AND col_no = 2))
           ) AS n_good_keys,
           max(cell.text) FILTER (col_no = 0) AS text_0,
           max(cell.text) FILTER (col_no = 1) AS text_1,
           max(cell.text) FILTER (col_no = 2) AS text_2,
           max(cell.text) FILTER (col_no = 3) AS text_3,
           max(cell.text) FILTER (col_no = 4) AS text_4
    FROM (SELECT DISTINCT path, sheet_no, row_no FROM sheet_rows) AS r
    JOIN ${sheets} AS s USING (path, sheet_no)
    LEFT JOIN ${sheet_cells} AS c
        ON c.path = r.path AND c.sheet_no = r.sheet_no AND c.row_no = r.row_no
        AND col_no < width - filler
    WHERE problem IS NULL AND r.row_no >= data_from
    GROUP BY ALL
)
SELECT *, contains(text_0, '数据来源：') IS TRUE AS is_footer,
       n_good_keys = n_keys
       AND NOT (is_footer AND layout IN ('series', 'holdings'))
       AND (layout <> 'summary' OR n_filled = n_columns) AS kept
FROM outlined
