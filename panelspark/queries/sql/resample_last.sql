SELECT fund_id, fund_name, quarter_end AS obs_date, indicator, arg_max(num, day) AS num,
       max(day) AS source_date
FROM (SELECT * RENAME (obs_date AS day), ${quarter_end} AS quarter_end FROM ${fund_winners})
GROUP BY ALL
