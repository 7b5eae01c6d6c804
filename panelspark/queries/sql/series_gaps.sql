WITH prices AS (FROM ${stock_readings} WHERE indicator = 'close'),
steps AS (
    SELECT stock_id, obs_date AS since,
           lead(obs_date) OVER (PARTITION BY stock_id ORDER BY obs_date) AS resumed
    FROM prices
)
SELECT stock_id, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*) AS n_days
FROM steps
JOIN (SELECT DISTINCT obs_date FROM prices) ON obs_date > since AND obs_date < resumed
GROUP BY stock_id, since
