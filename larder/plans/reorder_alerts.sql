WITH l AS (SELECT item_code, unnest(reorder_levels, max_depth := 2) FROM item_planning),
b AS (SELECT item_code, warehouse, max(actual_qty) AS stock FROM bins GROUP BY 1, 2)
SELECT item_code, warehouse, supplier, coalesce(stock, 0) AS stock, reorder_level,
       CAST(reorder_level - coalesce(stock, 0) AS DECIMAL(18,4)) AS shortfall, reorder_qty
FROM l LEFT JOIN b USING (item_code, warehouse) WHERE coalesce(stock, 0) < reorder_level
