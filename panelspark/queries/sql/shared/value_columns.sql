-- The value columns of fitting sheets, with the date and indicator that their headers give.
WITH cells AS ${sheet_cells},
grid AS (
    SELECT *, unnest(range(width)) AS col_no FROM ${sheets} WHERE problem IS NULL
),
headed AS (
    SELECT grid.*, above.cell AS above, below.cell AS below,
           count(above.cell) OVER (PARTITION BY path, sheet_no ORDER BY col_no) AS span
    FROM grid
    LEFT JOIN (FROM cells WHERE row_no = 1) AS above USING (path, sheet_no, col_no)
    LEFT JOIN (FROM cells WHERE row_no = 2) AS below USING (path, sheet_no, col_no)
),
filled AS (
    SELECT *, above.text AS heading,
           (first_value(above) OVER leftwards).text AS period_label,
           (last_value(below IGNORE NULLS) OVER leftwards).text AS lower_label
    FROM headed
    WINDOW leftwards AS (PARTITION BY path, sheet_no, span ORDER BY col_no)
)
SELECT path, sheet_no, col_no, layout,
       CASE layout WHEN 'series' THEN above.ts::DATE WHEN 'tagged' THEN parsed.obs_date
                   WHEN 'summary' THEN ${period_end} END AS obs_date,
       CASE layout WHEN 'tagged' THEN parsed.indicator WHEN 'summary' THEN lower_label
                   WHEN 'holdings' THEN heading END AS indicator,
       layout = 'tagged' AND heading IS NOT NULL AND parsed IS NULL AS bad_tag
FROM (SELECT *, ${parsed_heading} AS parsed FROM filled)
WHERE col_no >= n_keys AND col_no < width - filler
