-- The last day of the quarter of the column `obs_date`.
last_day(date_trunc('quarter', obs_date) + INTERVAL 2 MONTH)
