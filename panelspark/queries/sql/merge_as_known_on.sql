WITH usable AS ${usable_fund_rows},
known AS (
    SELECT DISTINCT ON (fund_id, fund_name, obs_date, indicator)
           fund_id, fund_name, obs_date, indicator, num, path, exported_at
    FROM usable
    WHERE exported_at < TIMESTAMP '2024-07-01'
    ORDER BY exported_at DESC, path, sheet_no, row_no, col_no
)
SELECT known.*, count(*) FILTER (later.num <> known.num) > 0 AS restated_later
FROM known
LEFT JOIN (FROM usable WHERE exported_at >= TIMESTAMP '2024-07-01') AS later
    USING (fund_id, fund_name, obs_date, indicator)
GROUP BY ALL
