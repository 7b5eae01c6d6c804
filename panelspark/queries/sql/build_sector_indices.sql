WITH members AS MATERIALIZED (
    SELECT sector, moves.obs_date, growth, caps.num AS weight
    FROM ${price_growth} AS moves
    ASOF JOIN (FROM ${stock_readings} WHERE indicator = 'mkt_cap' AND num > 0) AS caps
        ON moves.stock_id = caps.stock_id AND moves.obs_date > caps.obs_date
    LEFT JOIN ${sectors} AS sectors ON moves.stock_id = sectors.stock_id
    WHERE growth IS NOT NULL
),
days AS (
    SELECT scope, sector, obs_date, count(*) AS n_stocks,
           sum(weight * growth) / sum(weight) AS growth
    FROM (
        SELECT 'sector' AS scope, * FROM members
        UNION ALL
        SELECT 'market', * REPLACE (NULL AS sector) FROM members
    )
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY scope, sector ORDER BY obs_date) AS level
FROM days
