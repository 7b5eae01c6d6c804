WITH levels AS MATERIALIZED (
    SELECT indicator, id, quarter_end, arg_max(num, obs_date) AS level
    FROM (
        SELECT indicator, stock_id AS id, ${quarter_end} AS quarter_end, obs_date, num
        FROM ${stock_readings} WHERE indicator = 'close'
        UNION ALL
        SELECT indicator, fund_id, quarter_end, obs_date, num
        FROM ${fund_readings} WHERE indicator = 'nav'
    )
    WHERE num > 0
    GROUP BY ALL
),
gains AS (
    SELECT now.indicator, now.id, now.quarter_end, now.level / earlier.level - 1 AS gain
    FROM levels AS now JOIN levels AS earlier USING (indicator, id)
    WHERE now.quarter_end = last_day(earlier.quarter_end + INTERVAL 3 MONTH)
),
stocks AS (
    SELECT id AS stock_id, quarter_end, gain,
           median(gain) OVER (PARTITION BY quarter_end) AS market,
           median(gain) OVER (PARTITION BY quarter_end, sector) AS of_sector
    FROM gains LEFT JOIN ${sectors} ON id = stock_id
    WHERE indicator = 'close'
),
parts AS (
    SELECT fund_id, quarter_end, count(*) AS n_positions, sum(weight * market) AS market_part,
           sum(weight * (of_sector - market)) AS sector_part,
           sum(weight * (gain - of_sector)) AS stock_part
    FROM (
        SELECT * REPLACE (last_day(quarter_end + INTERVAL 3 MONTH) AS quarter_end)
        FROM ${positions}
        WHERE weight > 0
    )
    JOIN stocks USING (stock_id, quarter_end)
    GROUP BY ALL
)
SELECT parts.*, 100 * gain AS fund_return,
       100 * gain - market_part - sector_part - stock_part AS unexplained
FROM parts
LEFT JOIN gains ON indicator = 'nav' AND id = fund_id AND gains.quarter_end = parts.quarter_end
