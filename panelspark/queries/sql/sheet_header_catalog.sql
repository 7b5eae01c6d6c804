SELECT path, sheet_no, col_no, layout, if(understood, obs_date, NULL) AS obs_date,
       if(understood, indicator, NULL) AS indicator, understood
FROM (
    SELECT *, (obs_date IS NOT NULL OR layout IN ('tagged', 'holdings'))
              AND (indicator IS NOT NULL OR layout = 'series') AS understood
    FROM ${value_columns}
)
