SELECT entity_id AS stock_id, arg_min(cell.text, ${source_order}) AS sector
FROM tagged_cells
WHERE entity_type = 'stock' AND heading = 'sector' AND entity_id IS NOT NULL
  AND cell.text IS NOT NULL AND ${is_present}
GROUP BY ALL
