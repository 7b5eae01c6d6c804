SELECT * FROM fund_obs UNION ALL BY NAME SELECT * FROM holding_rows
