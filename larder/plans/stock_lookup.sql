SELECT b.item_code, i.item_name, b.warehouse, b.actual_qty FROM bins b LEFT JOIN item_master i USING (item_code)
WHERE b.actual_qty > 0
