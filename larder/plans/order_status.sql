WITH ln AS (SELECT name, deliveries, i, lines[i] AS line
       FROM (SELECT name, lines, deliveries, unnest(range(1, len(lines) + 1)) AS i FROM (SELECT DISTINCT * FROM sales_orders))),
d AS (SELECT name, line, greatest(coalesce(list_sum([x.qty FOR x IN deliveries IF x.docstatus = 1 AND x.line_no = i]), 0), 0) AS done FROM ln),
p AS (SELECT name, sum(line.qty) AS qty, sum(least(done, line.qty)) AS done, sum(line.amount) AS amount,
             sum(least(coalesce(line.billed_amount, 0), line.amount)) AS billed FROM d GROUP BY name),
s AS (SELECT o.*, CASE WHEN p.qty > 0 THEN CAST(p.done AS DOUBLE) * 100 / CAST(p.qty AS DOUBLE) ELSE 0 END AS pd,
             CASE WHEN p.amount > 0 THEN CAST(p.billed AS DOUBLE) * 100 / CAST(p.amount AS DOUBLE) ELSE 0 END AS pb
      FROM sales_orders o LEFT JOIN p ON p.name = o.name)
SELECT name, customer, round(pd, 2) AS per_delivered, round(pb, 2) AS per_billed,
       CASE WHEN docstatus = 0 THEN 'Draft' WHEN docstatus = 2 THEN 'Cancelled' WHEN on_hold THEN 'On Hold'
            WHEN pd < 100 AND pb < 100 THEN 'To Deliver and Bill' WHEN pd < 100 THEN 'To Deliver'
            WHEN pb < 100 THEN 'To Bill' ELSE 'Completed' END AS status
FROM s
