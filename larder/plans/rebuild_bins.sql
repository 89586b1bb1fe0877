WITH s AS (SELECT item_code, warehouse, sum(actual_qty) AS q FROM stock_ledger WHERE NOT is_cancelled GROUP BY 1, 2)
SELECT b.item_code, b.warehouse, CAST(b.actual_qty AS DECIMAL(18,4)) AS old_actual_qty,
       CAST(coalesce(s.q, 0) AS DECIMAL(18,4)) AS actual_qty, CAST(coalesce(s.q, 0) AS DECIMAL(18,4)) AS projected_qty
FROM bins b LEFT JOIN s USING (item_code, warehouse)
