SELECT path, sheet_no, row_no, col_no, cell.ts,
       month(cell.ts) / day(cell.ts) / year(cell.ts) AS ratio
FROM summary_cells
WHERE indicator = '同类排名' AND cell.ts IS NOT NULL
