WITH quarters AS MATERIALIZED (
    SELECT fund_id, quarter_end,
           arg_max(num, obs_date) FILTER (indicator = 'net_assets') AS assets,
           arg_max(num, obs_date) FILTER (indicator = 'nav') AS nav
    FROM ${fund_readings}
    WHERE num > 0
    GROUP BY ALL
    HAVING assets IS NOT NULL
),
houses AS (
    SELECT entity_id AS fund_id, arg_min(cell.text, ${source_order}) AS house
    FROM tagged_cells
    WHERE entity_type = 'fund' AND heading = 'house' AND cell.text IS NOT NULL AND ${is_present}
    GROUP BY ALL
),
funds AS (
    SELECT fund_id, quarter_end, coalesce(earlier.assets, 0) AS opening,
           coalesce(now.assets, 0) AS closing, earlier.assets * (now.nav / earlier.nav - 1) AS gain
    FROM quarters AS now
    FULL JOIN (
        SELECT * REPLACE (last_day(quarter_end + INTERVAL 3 MONTH) AS quarter_end) FROM quarters
    ) AS earlier USING (fund_id, quarter_end)
    WHERE quarter_end IN (SELECT quarter_end FROM quarters)
),
scoped AS (
    SELECT *, unnest(['both', 'house', 'fund_type', 'market']) AS scope
    FROM funds LEFT JOIN houses USING (fund_id) LEFT JOIN ${fund_types} USING (fund_id)
)
SELECT quarter_end, scope, if(scope IN ('both', 'house'), house, NULL) AS house,
       if(scope IN ('both', 'fund_type'), fund_type, NULL) AS fund_type, count(*) AS n_funds,
       sum(opening) AS opening, coalesce(sum(gain), 0) AS market_gain,
       coalesce(sum(closing - opening - gain), 0) AS net_flow,
       sum(if(gain IS NULL, closing - opening, 0)) AS other_change, sum(closing) AS closing
FROM scoped
GROUP BY 1, 2, 3, 4
