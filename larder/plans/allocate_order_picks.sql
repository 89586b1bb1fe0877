WITH o AS (SELECT name, delivery_date, deliveries, lines, unnest(range(1, len(lines) + 1)) AS i
           FROM sales_orders WHERE docstatus = 1 AND NOT on_hold),
l AS (SELECT name, i, delivery_date, lines[i].item_code AS item_code, lines[i].warehouse AS warehouse,
             lines[i].qty - greatest(coalesce(list_sum([x.qty FOR x IN deliveries IF x.docstatus = 1 AND x.line_no = i]), 0), 0) AS pending
      FROM o),
q AS (SELECT *, coalesce(sum(pending) OVER (PARTITION BY item_code, warehouse ORDER BY delivery_date NULLS LAST, name, i
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM l WHERE pending > 0 AND warehouse IS NOT NULL),
b AS (SELECT item_code, warehouse, greatest(max(actual_qty), 0) AS stock FROM bins GROUP BY 1, 2),
p AS (SELECT q.*, greatest(least(coalesce(b.stock, 0) - earlier, pending), 0) AS pick FROM q LEFT JOIN b USING (item_code, warehouse))
SELECT name AS sales_order, i AS line_idx, item_code, warehouse, delivery_date, CAST(pending AS DECIMAL(18,4)) AS pending_qty,
       CAST(pick AS DECIMAL(18,4)) AS pick_qty, CAST(pending - pick AS DECIMAL(18,4)) AS short_qty
FROM p
