WITH RECURSIVE pairs AS (
    FROM (SELECT stock_id, stock_name FROM stock_obs
          UNION SELECT stock_id, stock_name FROM holding_rows)
    WHERE stock_id IS NOT NULL AND stock_name IS NOT NULL
),
reach(stock_id, other) AS (
    SELECT stock_id, stock_id FROM pairs
    UNION
    SELECT reach.stock_id, b.stock_id
    FROM reach
    JOIN pairs AS a ON a.stock_id = other
    JOIN pairs AS b ON b.stock_name = a.stock_name
)
SELECT reach.stock_id, min(other) AS group_id, count(DISTINCT other) AS n_ids,
       count(DISTINCT stock_name) AS n_names
FROM reach
JOIN pairs ON pairs.stock_id = other
GROUP BY ALL
