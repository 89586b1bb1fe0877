WITH l AS (SELECT item_code, unnest(reorder_levels, max_depth := 2) FROM item_planning),
b AS (SELECT item_code, warehouse, max(actual_qty) AS stock FROM bins GROUP BY 1, 2),
o AS (SELECT item_code, warehouse, supplier, greatest(reorder_level - coalesce(stock, 0), coalesce(reorder_qty, 0)) AS qty
      FROM l LEFT JOIN b USING (item_code, warehouse)
      WHERE coalesce(stock, 0) < reorder_level AND trim(supplier) <> ''),
r AS (SELECT item_code, arg_min(price_list_rate, (-epoch_us(modified), name)) AS rate
      FROM item_prices WHERE price_list = 'Standard Buying' GROUP BY item_code)
SELECT supplier, row_number() OVER (PARTITION BY supplier ORDER BY item_code, warehouse) AS line_no, item_code, warehouse,
       CAST(qty AS DECIMAL(18,4)) AS qty, rate, CAST(round(qty * rate, 2) AS DECIMAL(18,2)) AS amount
FROM o LEFT JOIN r USING (item_code)
