WITH held AS ${positions},
sides AS (
    SELECT fund_id, quarter_end, stock_id, shares, true AS is_later FROM held
    UNION ALL
    SELECT fund_id, last_day(quarter_end + 80), stock_id, shares, false FROM held
)
SELECT fund_id, quarter_end, stock_id, max(shares) FILTER (NOT is_later) AS shares_before,
       max(shares) FILTER (is_later) AS shares_after,
       CASE WHEN bool_and(is_later) THEN 'entered' WHEN NOT bool_or(is_later) THEN 'exited'
            WHEN count(shares) < 2 THEN 'unknown'
            WHEN shares_after > shares_before THEN 'increased'
            WHEN shares_after < shares_before THEN 'decreased' ELSE 'unchanged' END AS move
FROM (FROM sides QUALIFY count(DISTINCT is_later) OVER (PARTITION BY fund_id, quarter_end) = 2)
GROUP BY fund_id, quarter_end, stock_id
