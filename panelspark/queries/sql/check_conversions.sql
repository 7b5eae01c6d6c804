WITH problems AS (
    SELECT 'tagged_cells' AS source_table, path, sheet_no, row_no, col_no, 'bad_tag' AS problem
    FROM ${labelled_cells}
    WHERE heading IS NOT NULL AND grain IS NULL
    UNION
    SELECT 'summary_cells', path, sheet_no, row_no, col_no, 'bad_period'
    FROM summary_cells
    WHERE period_label IS NOT NULL AND ${period_end} IS NULL
    UNION
    SELECT 'holding_rows', path, sheet_no, row_no, 0, 'bad_period'
    FROM holding_rows
    WHERE period_label IS NOT NULL AND ${period_end} IS NULL
    UNION
    SELECT 'summary_cells', path, sheet_no, row_no, col_no,
           CASE WHEN cell.num IS NOT NULL OR cell.flag IS NOT NULL THEN 'rank_kind'
                WHEN cell.text IS NOT NULL AND ${rank_sides} IS NULL THEN 'rank_form'
                WHEN ${rank_sides}[2] = 0 THEN 'rank_zero' ELSE 'rank_above_one' END
    FROM summary_cells
    WHERE indicator = '同类排名' AND ${is_present} AND ${rank_ratio} IS NULL
)
SELECT source_table, path, sheet_no, problem, count(*) AS n_rows, min(row_no) AS first_row_no
FROM problems
GROUP BY ALL
