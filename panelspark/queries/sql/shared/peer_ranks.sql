SELECT fund_id, quarter_end, arg_min(ratio, ${source_order}) AS peer_rank
FROM (SELECT *, ${period_end} AS quarter_end, ${rank_ratio} AS ratio FROM summary_cells)
WHERE indicator = '同类排名' AND fund_id IS NOT NULL AND quarter_end IS NOT NULL
  AND ratio IS NOT NULL
GROUP BY ALL
