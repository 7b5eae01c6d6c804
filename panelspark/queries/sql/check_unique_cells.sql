SELECT path, sheet_no, stock_id, stock_name, obs_date, indicator, min(row_no) AS first_row_no
FROM ${usable_stock_rows}
GROUP BY ALL
HAVING count(*) > 1
