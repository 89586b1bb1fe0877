SELECT l.item_code, CAST(count(DISTINCT i.customer) AS DOUBLE) AS reach_estimate, count(*) AS lines
FROM invoice_lines l JOIN sales_invoices i ON i.name = l.parent
WHERE i.docstatus = 1 GROUP BY l.item_code
