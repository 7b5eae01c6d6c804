SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name, ${loader} AS loader,
       CASE WHEN loader IS NOT NULL THEN 'routed'
            WHEN suffix(path, '.xlsx') AND NOT regexp_matches(path, '(^|/)\.') THEN 'unmatched'
            ELSE 'ignored' END AS status
FROM sheet_rows
