SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month,
       CAST(round(sum(grand_total), 2) AS DECIMAL(18,2)) AS revenue, count(*) AS invoices
FROM sales_invoices
WHERE docstatus = 1 AND posting_date > DATE '2025-06-30' AND posting_date <= DATE '2026-06-30'
GROUP BY 1
