SELECT path, sheet_no, row_no,
       CASE WHEN loader LIKE 'fund%' THEN text_0 END AS fund_id,
       CASE WHEN loader LIKE 'fund%' THEN text_1 END AS fund_name,
       CASE WHEN loader LIKE 'stock%' THEN text_0 WHEN n_keys = 5 THEN text_3 END AS stock_id,
       CASE WHEN loader LIKE 'stock%' THEN text_1 WHEN n_keys = 5 THEN text_4 END AS stock_name,
       CASE WHEN n_keys = 3 THEN text_2 END AS indicator,
       CASE WHEN n_keys = 5 THEN text_2 END AS period_label
FROM ${data_rows}
