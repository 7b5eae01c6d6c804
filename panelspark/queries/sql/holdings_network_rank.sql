WITH RECURSIVE edges AS (FROM ${positions} WHERE weight > 0),
arcs AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY quarter_end, sender) AS part,
           count(DISTINCT sender) OVER (PARTITION BY quarter_end) AS n_nodes
    FROM (
        SELECT quarter_end, ['fund', fund_id], ['stock', stock_id], weight FROM edges
        UNION ALL
        SELECT quarter_end, ['stock', stock_id], ['fund', fund_id], weight FROM edges
    ) AS both_ways(quarter_end, sender, receiver, weight)
),
scores(step, quarter_end, node, n_edges, score) AS (
    SELECT 0, quarter_end, sender, count(*), 1 / max(n_nodes) FROM arcs GROUP BY ALL
    UNION ALL
    SELECT step + 1, arcs.quarter_end, receiver, count(*),
           0.15::DOUBLE / max(n_nodes) + 0.85 * sum(part * score)
    FROM scores
    JOIN arcs ON sender = node AND arcs.quarter_end = scores.quarter_end
    WHERE step < 20
    GROUP BY ALL
)
SELECT quarter_end, node[1] AS node_type, node[2] AS node_id, n_edges, score
FROM scores
WHERE step = 20
