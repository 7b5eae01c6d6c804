SELECT stock_id, stock_name, obs_date, indicator, coalesce(incoming.num, saved.num) AS num,
       if(incoming.num IS NULL, text, NULL) AS text, if(incoming.num IS NULL, ts, NULL) AS ts,
       if(incoming.num IS NULL, flag, NULL) AS flag,
       CASE WHEN grain IS NULL THEN 'inserted' WHEN incoming.num IS NULL THEN 'kept'
            WHEN incoming.num = saved.num THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (FROM ${newest_cells} WHERE grain = 'stock_series') AS saved
FULL JOIN ${stock_winners} AS incoming USING (stock_id, stock_name, obs_date, indicator)
