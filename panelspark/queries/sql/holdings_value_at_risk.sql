WITH moves AS MATERIALIZED (FROM ${price_growth}),
held AS MATERIALIZED (FROM ${positions} WHERE weight > 0),
days AS (
    SELECT quarter_end, obs_date, obs_date <= quarter_end AS is_past
    FROM (SELECT DISTINCT quarter_end FROM held)
    JOIN (SELECT DISTINCT obs_date FROM moves)
        ON obs_date <= last_day(quarter_end + INTERVAL 3 MONTH)
    QUALIFY row_number() OVER (PARTITION BY quarter_end, is_past ORDER BY obs_date DESC) <= 250
),
losses AS MATERIALIZED (
    SELECT fund_id, quarter_end, obs_date, is_past, -sum(weight * coalesce(growth - 1, 0)) AS loss
    FROM held JOIN days USING (quarter_end) LEFT JOIN moves USING (stock_id, obs_date)
    GROUP BY ALL
),
risks AS (
    SELECT fund_id, quarter_end, n_days, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
    FROM (
        SELECT *, count(*) OVER portfolio AS n_days,
               row_number() OVER (portfolio ORDER BY loss DESC) AS place
        FROM losses
        WHERE is_past
        WINDOW portfolio AS (PARTITION BY fund_id, quarter_end)
    )
    WHERE place <= ceil(n_days / 20)
    GROUP BY ALL
)
SELECT fund_id, quarter_end, n_days, value_at_risk, expected_shortfall,
       count(*) FILTER (NOT is_past) AS n_test_days,
       count(*) FILTER (NOT is_past AND loss > value_at_risk + 1e-6) AS n_breaches
FROM risks JOIN losses USING (fund_id, quarter_end)
GROUP BY ALL
