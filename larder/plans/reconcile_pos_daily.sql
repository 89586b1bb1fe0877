WITH p AS (SELECT seq, payload FROM doc_events WHERE doctype = 'POS Order' AND json_valid(payload)
             AND payload ->> '$.order_guid' IS NOT NULL AND json_type(payload, '$.items') = 'ARRAY'),
o AS (SELECT payload ->> '$.order_guid' AS order_guid, arg_min(payload, seq) AS payload FROM p GROUP BY 1),
orders AS (SELECT order_guid, CAST(CAST(payload ->> '$.closed_at' AS TIMESTAMP) AS DATE) AS day,
                  coalesce(payload ->> '$.customer', 'CUST-00001') AS customer,
                  CAST(payload ->> '$.check_total' AS DECIMAL(18,4)) AS total FROM o),
inv AS (SELECT posting_date AS day, customer, CAST(grand_total AS DECIMAL(18,4)) AS total FROM sales_invoices WHERE docstatus = 1),
keys AS (SELECT DISTINCT day, customer, total FROM inv),
flag AS (SELECT o.*, k.day IS NOT NULL AS invoiced FROM orders o
         LEFT JOIN keys k ON k.day = o.day AND k.customer = o.customer AND k.total = o.total),
pd AS (SELECT day, CAST(sum(total) AS DECIMAL(18,2)) AS pos_total, count(*) AS pos_orders,
              count(*) FILTER (WHERE NOT invoiced) AS orders_without_invoice FROM flag GROUP BY day),
id AS (SELECT day, CAST(sum(total) AS DECIMAL(18,2)) AS invoice_total FROM inv GROUP BY day)
SELECT coalesce(pd.day, id.day) AS day, CAST(coalesce(pos_total, 0) AS DECIMAL(18,2)) AS pos_total,
       CAST(coalesce(invoice_total, 0) AS DECIMAL(18,2)) AS invoice_total, coalesce(pos_orders, 0) AS pos_orders,
       coalesce(orders_without_invoice, 0) AS orders_without_invoice
FROM pd FULL JOIN id ON pd.day = id.day
