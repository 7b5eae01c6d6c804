SELECT path, sheet_no, fund_id, fund_name, obs_date, stock_id, stock_name, indicator,
       count(*) AS n_cells, count(DISTINCT num) AS n_values,
       count(DISTINCT period_label) AS n_labels, list_sort(list(row_no)) AS row_nos
FROM ${holding_cells}
GROUP BY ALL
HAVING n_cells > 1
