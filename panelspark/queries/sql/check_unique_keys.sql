SELECT path, fund_id, fund_name, obs_date, min(sheet_no) AS first_sheet_no,
       max(sheet_no) AS last_sheet_no
FROM ${usable_fund_rows}
GROUP BY ALL
HAVING count(DISTINCT sheet_no) > 1
