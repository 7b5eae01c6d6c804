-- The tagged cells with what their heading names.
SELECT *, parsed.indicator, parsed.obs_date,
       CASE WHEN parsed IS NULL THEN NULL WHEN parsed.obs_date IS NULL THEN entity_type || '_static'
            ELSE entity_type || '_series' END AS grain
FROM (SELECT *, ${parsed_heading} AS parsed FROM tagged_cells)
