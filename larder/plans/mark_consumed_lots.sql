WITH l AS (SELECT name, item_code, warehouse, expiry_date, status, CAST(greatest(coalesce(qty, 0), 0) AS DECIMAL(18,4)) AS held
           FROM item_lots WHERE warehouse IS NOT NULL AND status IS DISTINCT FROM 'Consumed'),
t AS (SELECT *, sum(held) OVER (PARTITION BY item_code, warehouse ORDER BY expiry_date DESC NULLS FIRST, name DESC
                                ROWS UNBOUNDED PRECEDING) - held AS before FROM l),
b AS (SELECT item_code, warehouse, max(actual_qty) AS stock FROM bins GROUP BY ALL),
r AS (SELECT t.*, CAST(least(greatest(coalesce(stock, 0) - before, 0), held) AS DECIMAL(18,4)) AS remaining_qty
      FROM t LEFT JOIN b USING (item_code, warehouse))
SELECT name, item_code, warehouse, expiry_date, remaining_qty, CASE WHEN remaining_qty = 0 THEN 'Consumed' ELSE status END AS new_status
FROM r
