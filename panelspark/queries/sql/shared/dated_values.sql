-- The unconverted values of kept rows, in the columns whose header should give a date.
SELECT path, sheet_no, row_no, col_no, layout,
       CASE WHEN loader LIKE 'fund%' THEN text_0 END AS fund_id,
       CASE WHEN loader LIKE 'fund%' THEN text_1 END AS fund_name,
       CASE WHEN loader LIKE 'stock%' THEN text_0 END AS stock_id,
       CASE WHEN loader LIKE 'stock%' THEN text_1 END AS stock_name,
       obs_date, if(layout = 'series', text_2, c.indicator) AS indicator, cell.*,
       CASE WHEN obs_date IS NOT NULL THEN NULL WHEN layout = 'series' THEN 'bad_date'
            WHEN layout = 'summary' THEN 'bad_period' ELSE 'bad_tag' END AS date_fault
FROM ${data_rows}
JOIN ${sheet_cells} USING (path, sheet_no, row_no)
JOIN ${value_columns} AS c USING (path, sheet_no, col_no, layout)
WHERE kept AND CASE layout WHEN 'series' THEN true WHEN 'summary' THEN c.indicator IS NOT NULL
                           WHEN 'tagged' THEN obs_date IS NOT NULL OR bad_tag END
