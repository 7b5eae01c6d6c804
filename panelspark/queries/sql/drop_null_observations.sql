SELECT * FROM fund_obs
WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL AND obs_date IS NOT NULL
  AND indicator IS NOT NULL AND NOT isnan(num)
