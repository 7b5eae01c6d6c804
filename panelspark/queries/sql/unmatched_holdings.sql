SELECT *
FROM (
    SELECT stock_id,
           stock_id IN (SELECT stock_id FROM ${stock_readings} WHERE indicator = 'close')
               AS has_prices,
           stock_id IN (SELECT stock_id FROM ${sectors}) AS has_sector,
           count(*) AS n_positions, count(DISTINCT fund_id) AS n_funds,
           max(quarter_end) AS last_period
    FROM ${positions}
    GROUP BY stock_id
)
WHERE NOT (has_prices AND has_sector)
