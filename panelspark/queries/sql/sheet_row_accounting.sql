WITH fates AS (
    SELECT path, sheet_no,
           CASE WHEN kept THEN 'kept' WHEN n_filled = 0 THEN 'blank' WHEN is_footer THEN 'footer'
                WHEN n_good_keys < n_keys THEN 'bad_key' ELSE 'incomplete' END AS fate
    FROM ${data_rows}
)
SELECT path, sheet_no, loader, count(fate) AS n_rows,
       count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'blank') AS n_blank,
       count(*) FILTER (fate = 'footer') AS n_footer,
       count(*) FILTER (fate = 'bad_key') AS n_bad_key,
       count(*) FILTER (fate = 'incomplete') AS n_incomplete
FROM ${sheets}
LEFT JOIN fates USING (path, sheet_no)
WHERE problem IS NULL
GROUP BY ALL
