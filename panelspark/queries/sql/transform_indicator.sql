SELECT path, sheet_no, row_no, col_no, indicator, cell.*
FROM summary_cells
WHERE indicator IS DISTINCT FROM '同类排名'
UNION ALL BY NAME
SELECT path, sheet_no, row_no, col_no, indicator, ${rank_ratio} AS num
FROM summary_cells
WHERE indicator = '同类排名'
