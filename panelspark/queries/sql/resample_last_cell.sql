SELECT fund_id, fund_name, quarter_end AS obs_date, max(indicator) AS indicator,
       arg_max(num, (indicator, day)) AS num, arg_max(day, (indicator, day)) AS source_date,
       count(DISTINCT indicator) - 1 AS n_lost
FROM (SELECT * RENAME (obs_date AS day), ${quarter_end} AS quarter_end FROM ${fund_winners})
GROUP BY ALL
