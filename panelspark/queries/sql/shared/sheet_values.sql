-- The values of kept rows, with their keys and the conversions that fail.
WITH placed AS (
    SELECT path, sheet_no, row_no, col_no, loader, layout, text_0, text_1, text_3, text_4, cell,
           split_part(loader, '_', 1) AS entity,
           if(layout = 'holdings', ${period_end}, c.obs_date) AS obs_date,
           if(layout = 'series', text_2, c.indicator) AS indicator,
           layout = 'summary' AND c.indicator = '同类排名' AS is_rank,
           ${rank_ratio} AS ratio
    FROM (SELECT *, text_2 AS period_label FROM ${data_rows} WHERE kept)
    JOIN ${sheet_cells} USING (path, sheet_no, row_no)
    JOIN ${value_columns} AS c USING (path, sheet_no, col_no, layout)
)
SELECT path, sheet_no, row_no, col_no, loader,
       entity || CASE WHEN layout = 'holdings' THEN '_holdings'
                      WHEN obs_date IS NULL THEN '_static' ELSE '_series' END AS grain,
       if(entity = 'fund', text_0, NULL) AS fund_id,
       if(entity = 'fund', text_1, NULL) AS fund_name,
       CASE WHEN entity = 'stock' THEN text_0 WHEN layout = 'holdings' THEN text_3 END AS stock_id,
       CASE WHEN entity = 'stock' THEN text_1 WHEN layout = 'holdings' THEN text_4 END
           AS stock_name,
       obs_date, indicator,
       if(is_rank, ratio, cell.num) AS num, if(is_rank, NULL, cell.text) AS text,
       if(is_rank, NULL, cell.ts) AS ts, if(is_rank, NULL, cell.flag) AS flag,
       layout = 'series' AND obs_date IS NULL AS bad_date,
       layout IN ('summary', 'holdings') AND obs_date IS NULL AS bad_period,
       is_rank AND ratio IS NULL AS bad_rank
FROM placed
WHERE indicator IS NOT NULL
