WITH levels AS ${month_end_values},
pairs AS (
    SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, a.num AS x, b.num AS y
    FROM levels AS a
    JOIN levels AS b USING (stock_id, month_end)
    WHERE a.indicator < b.indicator
)
SELECT indicator_a, indicator_b, count(*) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM (
    SELECT *, (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS rank_x,
           (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS rank_y
    FROM pairs
    WINDOW pair AS (PARTITION BY indicator_a, indicator_b)
)
GROUP BY ALL
