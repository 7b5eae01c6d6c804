WITH RECURSIVE links AS MATERIALIZED ${similar_funds},
reach(fund_id, quarter_end, other) AS (
    SELECT fund_a, quarter_end, fund_b FROM links
    UNION
    SELECT fund_id, reach.quarter_end, fund_b
    FROM reach
    JOIN links ON fund_a = other AND links.quarter_end = reach.quarter_end
)
SELECT fund_id, quarter_end, min(other) AS family_id, count(*) AS n_funds FROM reach GROUP BY ALL
