SELECT fund_id, quarter_end, arg_min(cell.num, ${source_order}) AS fund_return
FROM (SELECT *, ${period_end} AS quarter_end FROM summary_cells)
WHERE indicator = 'return' AND fund_id IS NOT NULL AND quarter_end IS NOT NULL
  AND NOT isnan(cell.num)
GROUP BY ALL
