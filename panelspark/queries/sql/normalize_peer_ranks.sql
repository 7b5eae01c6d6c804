SELECT DISTINCT path, sheet_no, row_no, col_no, fund_id, ${period_end} AS obs_date, indicator,
       CASE WHEN indicator IS DISTINCT FROM '同类排名' THEN 'untouched'
            WHEN ratio IS NULL THEN 'invalid'
            WHEN cell.ts IS NULL THEN 'from_text' ELSE 'from_date' END AS outcome,
       coalesce(ratio, cell.num) AS num, if(ratio IS NULL, cell.text, NULL) AS text,
       if(ratio IS NULL, cell.ts, NULL) AS ts, cell.flag
FROM (SELECT *, if(indicator = '同类排名', ${rank_ratio}, NULL) AS ratio FROM summary_cells)
WHERE ${is_present}
