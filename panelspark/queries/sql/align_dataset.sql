SELECT * REPLACE (${aligned_date} AS obs_date), obs_date AS source_date
FROM (
    FROM ${merged_staged_tables}
    QUALIFY obs_date IS NULL OR obs_date = max(obs_date) OVER (
        PARTITION BY grain, fund_id, fund_name, stock_id, stock_name, indicator, ${aligned_date})
)
