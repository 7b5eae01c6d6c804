WITH usable AS ${usable_stock_rows},
withdrawn AS (
    SELECT path FROM usable
    GROUP BY path, stock_id, stock_name, obs_date
    HAVING count(DISTINCT sheet_no) > 1 OR count(DISTINCT indicator) < count(*)
)
SELECT stock_id, stock_name, obs_date, indicator,
       arg_min(num, ${source_order}) AS old_num, min(path) AS old_path,
       arg_min(num, ${source_order}) FILTER (stays) AS new_num, min(path) FILTER (stays) AS new_path
FROM (SELECT *, path NOT IN (FROM withdrawn) AS stays FROM usable)
GROUP BY ALL
HAVING old_path IS DISTINCT FROM new_path
