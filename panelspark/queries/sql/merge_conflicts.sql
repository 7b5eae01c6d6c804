WITH files AS (
    SELECT stock_id, stock_name, obs_date, indicator, path, arg_min(num, ${source_order}) AS num
    FROM ${usable_stock_rows}
    GROUP BY ALL
)
SELECT stock_id, stock_name, obs_date, indicator, count(*) AS n_files,
       count(DISTINCT files.num) AS n_values, min(files.num) AS low, max(files.num) AS high,
       kept.num AS kept_num, kept.path AS kept_path,
       count(*) FILTER (files.num <> kept.num) AS n_overruled
FROM files
JOIN ${stock_winners} AS kept USING (stock_id, stock_name, obs_date, indicator)
GROUP BY ALL
HAVING n_values > 1
