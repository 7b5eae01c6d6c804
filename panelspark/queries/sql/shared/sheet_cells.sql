-- The non-missing cells of the decoded sheets.
SELECT DISTINCT *
FROM (
    SELECT path, sheet_no, row_no, generate_subscripts(cells, 1) - 1 AS col_no,
           unnest(cells) AS cell
    FROM sheet_rows
)
WHERE ${is_present}
