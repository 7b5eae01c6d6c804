WITH ranked AS (
    SELECT *, CASE WHEN peer_rank <= 0.25 THEN 1 WHEN peer_rank <= 0.5 THEN 2
                   WHEN peer_rank <= 0.75 THEN 3 ELSE 4 END AS quartile
    FROM ${peer_ranks}
)
SELECT this.quarter_end, earlier.quartile AS from_quartile, this.quartile AS to_quartile,
       count(*) AS n_funds,
       count(*) / sum(count(*)) OVER (PARTITION BY this.quarter_end, earlier.quartile) AS share
FROM ranked AS this
JOIN ranked AS earlier USING (fund_id)
WHERE date_diff('month', earlier.quarter_end, this.quarter_end) = 3
GROUP BY 1, 2, 3
