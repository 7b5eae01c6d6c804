SELECT * REPLACE (${aligned_date} AS obs_date), obs_date AS source_date
FROM (
    SELECT *, if(obs_date IS NULL, 0, count(DISTINCT indicator) OVER period - 1) AS n_lost
    FROM ${newest_cells}
    WHERE ${has_whole_key}
    WINDOW period AS (PARTITION BY grain, fund_id, fund_name, stock_id, stock_name, ${aligned_date})
    QUALIFY obs_date IS NULL
         OR row_number() OVER (period ORDER BY indicator DESC, obs_date DESC) = 1
)
