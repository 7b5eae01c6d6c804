WITH tagged AS (
    SELECT *, ${parsed_heading} AS parsed
    FROM (
        SELECT 'tagged_cells' AS source_table, * FROM tagged_cells
        UNION ALL
        SELECT 'vendor_cells', * FROM vendor_cells
    )
),
numbers AS (
    SELECT 'stock_obs' AS source_table, 'stock_series' AS grain, stock_id AS entity_id, obs_date,
           indicator, num, path, sheet_no, row_no, col_no
    FROM stock_obs WHERE obs_date IS NOT NULL
    UNION ALL
    SELECT 'fund_obs', 'fund_series', fund_id, obs_date,
           indicator, num, path, sheet_no, row_no, col_no
    FROM fund_obs WHERE obs_date IS NOT NULL
    UNION ALL
    SELECT source_table, entity_type || if(parsed.obs_date IS NULL, '_static', '_series'),
           entity_id, parsed.obs_date, parsed.indicator, cell.num, path, sheet_no, row_no, col_no
    FROM tagged
),
measured AS MATERIALIZED (
    SELECT *,
           bool_and(source_table = 'vendor_cells') OVER (PARTITION BY grain, indicator) is_foreign
    FROM (
        FROM numbers
        WHERE entity_id IS NOT NULL AND indicator IS NOT NULL AND NOT isnan(num)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY grain, entity_id, obs_date, indicator
            ORDER BY path, source_table, sheet_no, row_no, col_no
        )
    )
),
pairs AS (
    SELECT f.grain, f.indicator, k.indicator AS known, list(k.num / f.num) AS ratios,
           list_sort(ratios)[(len(ratios) + 1) // 2] AS factor
    FROM measured AS f
    JOIN measured AS k
        ON f.grain = k.grain AND f.entity_id = k.entity_id
        AND f.obs_date IS NOT DISTINCT FROM k.obs_date
    WHERE f.is_foreign AND NOT k.is_foreign AND f.num <> 0 AND k.num <> 0
    GROUP BY 1, 2, 3
),
matches AS (
    FROM pairs
    WHERE len(ratios) >= 20
      AND 10 * len([r FOR r IN ratios IF abs(r - factor) <= 1e-2 * abs(factor)]) >= 9 * len(ratios)
    QUALIFY 1 = row_number() OVER (PARTITION BY grain, indicator ORDER BY len(ratios) DESC, known)
)
SELECT grain, entity_id, obs_date, coalesce(known, measured.indicator) AS indicator,
       measured.num * coalesce(factor, 1) AS num, measured.indicator AS source_indicator, path
FROM measured LEFT JOIN matches USING (grain, indicator)
QUALIFY 1 = row_number() OVER (
    PARTITION BY grain, entity_id, obs_date, coalesce(known, measured.indicator)
    ORDER BY known IS NOT NULL, measured.indicator
)
