SELECT stock_id, indicator, month_end, num, count(*) OVER peers AS n_peers,
       if(n_peers > 1, percent_rank() OVER (peers ORDER BY num), NULL) AS percentile,
       CASE WHEN min(num) OVER peers < max(num) OVER peers
           THEN (num - avg(num) OVER peers) / stddev_samp(num) OVER peers END AS z_score
FROM ${month_end_values}
WINDOW peers AS (PARTITION BY indicator, month_end)
