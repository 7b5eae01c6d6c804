WITH exports AS (
    SELECT stock_id, obs_date, indicator, exported_at, arg_min(num, ${source_order}) AS num
    FROM stock_obs
    WHERE stock_id IS NOT NULL AND obs_date IS NOT NULL AND indicator IS NOT NULL AND NOT isnan(num)
    GROUP BY ALL
),
steps AS (
    SELECT *, num IS DISTINCT FROM lag(num) OVER in_time AS changed,
           lead(exported_at) OVER in_time AS next_at
    FROM exports
    WINDOW in_time AS (PARTITION BY stock_id, obs_date, indicator ORDER BY exported_at)
)
SELECT stock_id, obs_date, indicator, version_no, num, min(exported_at) AS valid_from,
       arg_max_null(next_at, exported_at) AS valid_to, count(*) AS n_exports
FROM (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY stock_id, obs_date, indicator ORDER BY exported_at) AS version_no
    FROM steps
)
GROUP BY ALL
