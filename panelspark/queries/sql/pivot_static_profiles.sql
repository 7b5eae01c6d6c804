SELECT entity_id AS stock_id, entity_name AS stock_name,
       max(cell.text) FILTER (heading = 'business') AS business,
       max(coalesce(cell.num, try_cast(regexp_extract(cell.text, '^[+-]?\d+(\.\d+)?$') AS DOUBLE)))
           FILTER (heading = 'employees') AS employees,
       max(cell.ts) FILTER (heading = 'listed') AS listed,
       max(cell.flag) FILTER (heading = 'marginable') AS marginable,
       max(cell.text) FILTER (heading = 'sector') AS sector
FROM (
    SELECT DISTINCT ON (entity_id, entity_name, heading) *
    FROM tagged_cells
    WHERE entity_type = 'stock' AND entity_id IS NOT NULL AND entity_name IS NOT NULL
      AND heading IN ('business', 'employees', 'listed', 'marginable', 'sector') AND ${is_present}
    ORDER BY path, sheet_no, row_no, col_no
)
GROUP BY ALL
