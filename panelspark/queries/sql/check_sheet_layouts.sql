SELECT path, sheet_no, loader, problem,
       CASE problem WHEN 'labelled_key' THEN first_label WHEN 'no_code_header' THEN 0 END AS col_no
FROM ${sheets}
WHERE problem IS NOT NULL
