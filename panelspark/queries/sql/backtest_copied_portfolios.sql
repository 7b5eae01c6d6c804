WITH moves AS MATERIALIZED (FROM ${price_growth}),
first_exports AS (
    FROM (SELECT *, ${period_end} AS period_end FROM holding_rows)
    WHERE fund_id IS NOT NULL AND stock_id IS NOT NULL AND period_end IS NOT NULL
        AND weight > 0 AND NOT isnan(weight)
    QUALIFY exported_at = min(exported_at) OVER (PARTITION BY fund_id, period_end)
),
targets AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY fund_id, period_end) AS target
    FROM (
        SELECT fund_id, period_end, stock_id, exported_at::DATE AS exported_on,
               arg_min(weight, (path, sheet_no, row_no)) AS weight
        FROM first_exports
        GROUP BY ALL
    )
),
-- A spell is the trading days on which a fund's account follows one report.
followed AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY fund_id ORDER BY period_end) AS spell
    FROM (
        SELECT fund_id, obs_date, max(period_end) AS period_end
        FROM (SELECT DISTINCT fund_id, period_end, exported_on FROM targets)
        JOIN (SELECT DISTINCT obs_date FROM moves) ON exported_on < obs_date
        GROUP BY ALL
    )
),
-- Stakes are per unit of money that went into the spell.
stakes AS MATERIALIZED (
    SELECT fund_id, spell, period_end, obs_date, stock_id, target,
           target * product(coalesce(growth, 1)) OVER so_far
               / first_value(coalesce(growth, 1)) OVER so_far AS stake
    FROM followed JOIN targets USING (fund_id, period_end)
    LEFT JOIN moves USING (stock_id, obs_date)
    WINDOW so_far AS (PARTITION BY fund_id, spell, stock_id ORDER BY obs_date)
),
inherited AS (
    SELECT fund_id, spell, stock_id, last_stake * coalesce(growth, 1) AS stake
    FROM (
        SELECT fund_id, spell + 1 AS spell, stock_id, arg_max(stake, obs_date) AS last_stake
        FROM stakes
        GROUP BY ALL
    )
    JOIN (SELECT fund_id, spell, min(obs_date) AS obs_date FROM followed GROUP BY ALL)
        USING (fund_id, spell)
    LEFT JOIN moves USING (stock_id, obs_date)
),
trades AS (
    SELECT fund_id, spell, coalesce(target, 0) AS wanted, coalesce(stake, 0) AS held,
           coalesce(sum(stake) OVER (PARTITION BY fund_id, spell), 1) AS total
    FROM (SELECT DISTINCT fund_id, spell, stock_id, target FROM stakes)
    FULL JOIN inherited USING (fund_id, spell, stock_id)
),
accounts AS (
    SELECT fund_id, spell,
           100 * product(kept) OVER (PARTITION BY fund_id ORDER BY spell) AS invested
    FROM (
        SELECT fund_id, spell, max(total) - 0.001 * sum(abs(wanted * total - held)) AS kept
        FROM trades
        GROUP BY ALL
    )
)
SELECT fund_id, obs_date, period_end, sum(invested * stake) AS value
FROM stakes JOIN accounts USING (fund_id, spell)
GROUP BY ALL
