SELECT path, sheet_no, row_no, col_no, cell.text,
       ${rank_sides}[1] / nullif(${rank_sides}[2], 0) AS ratio
FROM summary_cells
WHERE indicator = '同类排名' AND cell.text IS NOT NULL
