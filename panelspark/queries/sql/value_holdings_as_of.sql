SELECT fund_id, quarter_end, held.stock_id, shares, num AS close, obs_date AS price_date,
       shares * num AS worth
FROM ${positions} AS held
ASOF LEFT JOIN (FROM ${stock_readings} WHERE indicator = 'close' AND num > 0) AS prices
    ON held.stock_id = prices.stock_id AND quarter_end >= obs_date
