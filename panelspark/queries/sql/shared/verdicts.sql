-- Every routed file with its faults.
WITH sheet_values AS ${sheet_values},
shapes AS (
    SELECT path, loader, count(*) AS n_sheets, count(problem) > 0 AS bad_layout
    FROM ${sheets}
    GROUP BY ALL
),
tags AS (SELECT path, bool_or(bad_tag) AS bad_tag FROM ${value_columns} GROUP BY ALL),
conversions AS (
    SELECT path, bool_or(bad_date) AS bad_date, bool_or(bad_period) AS bad_period,
           bool_or(bad_rank) AS bad_rank
    FROM sheet_values
    GROUP BY ALL
),
repeats AS (
    SELECT path, sum(n)::BIGINT AS n_observations, bool_or(n > n_distinct) AS duplicate_cell,
           bool_or(n_sheets > 1) AS split_key
    FROM (
        SELECT path, count(*) AS n, count(DISTINCT (sheet_no, indicator)) AS n_distinct,
               count(DISTINCT sheet_no) AS n_sheets
        FROM sheet_values
        WHERE NOT (bad_date OR bad_period OR bad_rank)
        GROUP BY path, grain, fund_id, fund_name, stock_id, stock_name, obs_date
    )
    GROUP BY ALL
)
SELECT path, loader, n_sheets, coalesce(n_observations, 0) AS n_observations, bad_layout,
       bad_date IS TRUE AS bad_date, bad_tag IS TRUE AS bad_tag, bad_period IS TRUE AS bad_period,
       bad_rank IS TRUE AS bad_rank, duplicate_cell IS TRUE AS duplicate_cell,
       split_key IS TRUE AS split_key,
       (bad_layout OR bad_date OR bad_tag OR bad_period OR bad_rank OR duplicate_cell OR split_key)
           IS NOT TRUE AS sound
FROM shapes
LEFT JOIN tags USING (path)
LEFT JOIN conversions USING (path)
LEFT JOIN repeats USING (path)
