SELECT grain, indicator, count(*) AS n_cells, count(*) FILTER (finite IS NOT TRUE) AS n_missing,
       count(*) FILTER (num = 0) AS n_zero,
       count(DISTINCT coalesce(stock_id, fund_id)) FILTER (finite) AS n_securities,
       min(obs_date) FILTER (finite) AS first_date, max(obs_date) FILTER (finite) AS last_date,
       min(num) FILTER (finite) AS low, max(num) FILTER (finite) AS high,
       avg(num) FILTER (finite) AS mean, stddev_samp(num) FILTER (finite) AS std
FROM (
    SELECT DISTINCT 'stock_series' AS grain, NOT isnan(num) AS finite, * FROM stock_obs
    UNION ALL BY NAME
    SELECT DISTINCT 'fund_series' AS grain, NOT isnan(num) AS finite, * FROM fund_obs
)
WHERE indicator IS NOT NULL
GROUP BY ALL
