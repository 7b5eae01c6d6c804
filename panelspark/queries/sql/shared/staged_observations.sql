SELECT 'stock_obs' AS source_table, 'stock_series' AS grain, * FROM ${usable_stock_rows}
UNION ALL BY NAME
SELECT 'fund_obs' AS source_table, 'fund_series' AS grain, * FROM ${usable_fund_rows}
UNION ALL BY NAME
SELECT 'holding_rows' AS source_table, 'fund_holdings' AS grain, * FROM ${holding_cells}
UNION ALL BY NAME
SELECT DISTINCT 'tagged_cells' AS source_table, grain, path, sheet_no, row_no, col_no,
       if(entity_type = 'fund', entity_id, NULL) AS fund_id,
       if(entity_type = 'fund', entity_name, NULL) AS fund_name,
       if(entity_type = 'stock', entity_id, NULL) AS stock_id,
       if(entity_type = 'stock', entity_name, NULL) AS stock_name,
       obs_date, indicator, cell.*
FROM ${labelled_cells}
WHERE grain IS NOT NULL AND entity_id IS NOT NULL AND entity_name IS NOT NULL AND ${is_present}
UNION ALL BY NAME
SELECT DISTINCT 'summary_cells' AS source_table, 'fund_series' AS grain,
       path, sheet_no, row_no, col_no, fund_id, fund_name, obs_date, indicator, cell.*
FROM (
    SELECT ${period_end} AS obs_date, * REPLACE (if(
        indicator = '同类排名', {'num': ${rank_ratio}, 'text': NULL, 'ts': NULL, 'flag': NULL}, cell
    ) AS cell)
    FROM summary_cells
)
WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL AND obs_date IS NOT NULL
  AND indicator IS NOT NULL AND ${is_present}
