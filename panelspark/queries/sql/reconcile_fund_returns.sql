WITH levels AS (
    SELECT fund_id, quarter_end, arg_max(num, obs_date) AS nav
    FROM ${fund_readings}
    WHERE indicator = 'nav' AND num > 0
    GROUP BY ALL
),
gains AS (
    SELECT fund_id, this.quarter_end, 100 * (this.nav / earlier.nav - 1) AS implied
    FROM levels AS this
    JOIN levels AS earlier USING (fund_id)
    WHERE date_diff('month', earlier.quarter_end, this.quarter_end) = 3
)
SELECT fund_id, quarter_end, fund_return AS reported, implied,
       CASE WHEN implied IS NULL THEN 'unchecked'
            WHEN abs(fund_return - implied) > 1 THEN 'mismatch' ELSE 'match' END AS status
FROM ${reported_returns}
LEFT JOIN gains USING (fund_id, quarter_end)
