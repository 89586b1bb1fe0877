SELECT posting_date AS day, CAST(round(sum(grand_total), 2) AS DECIMAL(18,2)) AS sales_total
FROM sales_invoices WHERE docstatus = 1 AND posting_date >= DATE '2026-05-31'
GROUP BY posting_date
