SELECT grain, indicator, row_number() OVER (PARTITION BY grain ORDER BY indicator) AS column_no,
       CASE count(*)
           WHEN count(*) FILTER (
               num IS NOT NULL OR regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
           ) THEN 'double'
           WHEN count(ts) THEN 'timestamp_ntz'
           WHEN count(flag) THEN 'boolean'
           ELSE 'string'
       END AS value_type,
       count(*) AS n_values,
       count(*) OVER (PARTITION BY grain, translate(
           indicator, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1 AS case_clash
FROM ${staged_observations}
WHERE source_table IN ('stock_obs', 'tagged_cells', 'holding_rows')
GROUP BY grain, indicator
