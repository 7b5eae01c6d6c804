SELECT stock_id, stock_name, obs_date, indicator, arg_min(num, ${source_order}) AS num,
       min(path) AS path, count(DISTINCT path) AS n_files
FROM ${usable_stock_rows}
GROUP BY ALL
