SELECT CAST(round(coalesce(sum(grand_total) FILTER (WHERE posting_date = DATE '2026-06-30'), 0), 2) AS DECIMAL(18,2)) AS sales_today,
       CAST(round(coalesce(sum(grand_total) FILTER (WHERE posting_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'), 0), 2) AS DECIMAL(18,2)) AS sales_month_to_date,
       CAST(round(coalesce(sum(grand_total - coalesce(outstanding_amount, 0)) FILTER (WHERE posting_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'), 0), 2) AS DECIMAL(18,2)) AS collected_month_to_date,
       CAST(round(coalesce(sum(outstanding_amount) FILTER (WHERE outstanding_amount > 0), 0), 2) AS DECIMAL(18,2)) AS total_outstanding,
       CAST(round(avg(grand_total), 2) AS DECIMAL(18,2)) AS average_invoice,
       count(*) AS submitted_invoices
FROM sales_invoices WHERE docstatus = 1
