SELECT DISTINCT * FROM stock_obs
WHERE stock_id IS NOT NULL AND stock_name IS NOT NULL AND obs_date IS NOT NULL
  AND indicator IS NOT NULL AND NOT isnan(num)
