WITH navs AS (
    SELECT fund_id, obs_date, num, max(num) OVER (PARTITION BY fund_id ORDER BY obs_date) AS peak
    FROM ${fund_readings}
    WHERE indicator = 'nav' AND num > 0
),
troughs AS (
    SELECT DISTINCT ON (fund_id) fund_id, obs_date AS trough_date, peak AS lost_peak
    FROM navs
    WHERE num < peak
    ORDER BY 1 - num / peak DESC, obs_date
)
SELECT fund_id, count(*) AS n_readings, max(1 - num / peak) AS max_drawdown,
       min(obs_date) FILTER (num = lost_peak) AS peak_date, trough_date,
       min(obs_date) FILTER (num >= lost_peak AND obs_date > trough_date) AS recovery_date
FROM navs
LEFT JOIN troughs USING (fund_id)
GROUP BY ALL
