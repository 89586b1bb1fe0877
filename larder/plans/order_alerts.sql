WITH ln AS (SELECT name, deliveries, i, lines[i] AS line
       FROM (SELECT name, lines, deliveries, unnest(range(1, len(lines) + 1)) AS i FROM (SELECT DISTINCT * FROM sales_orders))),
d AS (SELECT name, line, greatest(coalesce(list_sum([x.qty FOR x IN deliveries IF x.docstatus = 1 AND x.line_no = i]), 0), 0) AS done FROM ln),
p AS (SELECT name, sum(line.qty) AS qty, sum(least(done, line.qty)) AS done, sum(line.amount) AS amount,
             sum(least(coalesce(line.billed_amount, 0), line.amount)) AS billed FROM d GROUP BY name),
s AS (SELECT o.*, CASE WHEN p.qty > 0 THEN CAST(p.done AS DOUBLE) * 100 / CAST(p.qty AS DOUBLE) ELSE 0 END AS pd,
             CASE WHEN p.amount > 0 THEN CAST(p.billed AS DOUBLE) * 100 / CAST(p.amount AS DOUBLE) ELSE 0 END AS pb
      FROM sales_orders o LEFT JOIN p ON p.name = o.name)
SELECT 'Sales Order' AS doctype, name AS doc_name, customer, 'order_submitted' AS alert, 'internal' AS audience,
       printf('%s was ordered by %s', name, customer) AS subject FROM s WHERE docstatus = 1 AND order_date = DATE '2026-06-30'
UNION ALL
SELECT 'Sales Order', name, customer, 'order_confirmation', 'customer', printf('We have received your order %s', name)
FROM s WHERE docstatus = 1 AND order_date = DATE '2026-06-30'
UNION ALL
SELECT 'Sales Order', name, customer, 'delivery_due_tomorrow', 'internal', printf('%s has to be delivered tomorrow', name)
FROM s WHERE docstatus = 1 AND delivery_date = DATE '2026-07-01' AND pd < 100
UNION ALL
SELECT 'Sales Order', name, customer, 'delivery_overdue', 'internal', printf('%s should have been delivered yesterday', name)
FROM s WHERE docstatus = 1 AND delivery_date = DATE '2026-06-29' AND pd < 100
UNION ALL
SELECT 'Sales Invoice', name, customer, 'invoice_ready', 'customer', printf('%s: please pay %s', name, CAST(grand_total AS VARCHAR))
FROM sales_invoices WHERE docstatus = 1 AND posting_date = DATE '2026-06-30'
UNION ALL
SELECT 'Sales Invoice', name, customer, 'invoice_overdue', 'internal', printf('%s of %s has to be paid today', name, customer)
FROM sales_invoices WHERE docstatus = 1 AND due_date = DATE '2026-06-30' AND outstanding_amount > 0
