WITH classes AS (
    SELECT path, sheet_no, row_no, col_no,
           CASE WHEN row_number() OVER rivals = 1 THEN 'won'
                WHEN num = first_value(num) OVER rivals THEN 'agreed' ELSE 'overruled' END AS fate
    FROM ${usable_stock_rows}
    WINDOW rivals AS (
        PARTITION BY stock_id, stock_name, obs_date, indicator ORDER BY ${source_order})
)
SELECT path, count(*) AS n_cells, count(*) FILTER (fate IS NULL) AS n_unusable,
       count(*) FILTER (fate = 'won') AS n_won, count(*) FILTER (fate = 'agreed') AS n_agreed,
       count(*) FILTER (fate = 'overruled') AS n_overruled, n_won = 0 AS redundant
FROM (SELECT DISTINCT path, sheet_no, row_no, col_no FROM stock_obs)
LEFT JOIN classes USING (path, sheet_no, row_no, col_no)
GROUP BY path
