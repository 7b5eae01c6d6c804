SELECT entity_id AS fund_id, arg_min(cell.text, ${source_order}) AS fund_type
FROM tagged_cells
WHERE entity_type = 'fund' AND heading = 'fund_type' AND entity_id IS NOT NULL
  AND cell.text IS NOT NULL AND ${is_present}
GROUP BY ALL
