WITH chosen AS (
    SELECT fund_id, fund_name, ${quarter_end} AS quarter_end, indicator,
           first(struct_pack(num, obs_date, path) ORDER BY obs_date DESC, ${source_order}) AS now,
           first(struct_pack(num, obs_date) ORDER BY obs_date DESC, ${source_order})
               FILTER (exported_at < TIMESTAMP '2024-07-01') AS earlier
    FROM ${usable_fund_rows}
    GROUP BY ALL
)
SELECT fund_id, fund_name, quarter_end, indicator, now.num, now.obs_date AS source_date, now.path,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier.num = now.num AND earlier.obs_date = now.obs_date THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM chosen
