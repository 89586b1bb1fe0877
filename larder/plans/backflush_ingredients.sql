WITH sold AS (SELECT item_code, sum(qty) AS sold FROM invoice_lines
              WHERE parent IN (SELECT name FROM sales_invoices WHERE docstatus = 1) GROUP BY item_code),
r AS (SELECT item_code, unnest(recipe, max_depth := 2) FROM item_planning)
SELECT ingredient_code, uom, CAST(sum(sold * qty_per_unit) AS DECIMAL(18,4)) AS quantity_used, count(DISTINCT item_code) AS items
FROM sold JOIN r USING (item_code) WHERE is_active GROUP BY ingredient_code, uom
