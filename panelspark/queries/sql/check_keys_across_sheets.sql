SELECT path, stock_id, stock_name, obs_date, list_sort(list(DISTINCT sheet_no)) AS sheets,
       count(*) AS n_cells
FROM ${usable_stock_rows}
GROUP BY ALL
HAVING len(sheets) > 1
