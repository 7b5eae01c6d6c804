SELECT fund_id, fund_name, obs_date, indicator, num,
       row_number() OVER (ORDER BY fund_id, fund_name, obs_date, indicator) AS row_index
FROM ${fund_winners}
