SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month,
       CAST(round(sum(grand_total), 2) AS DECIMAL(18,2)) AS revenue,
       CAST(round(sum(grand_total) - sum(coalesce(outstanding_amount, 0)), 2) AS DECIMAL(18,2)) AS paid,
       CAST(round(sum(coalesce(outstanding_amount, 0)), 2) AS DECIMAL(18,2)) AS outstanding
FROM sales_invoices WHERE docstatus = 1 GROUP BY 1
