SELECT name AS invoice, customer, posting_date, due_date,
       CAST(round(grand_total, 2) AS DECIMAL(18,2)) AS grand_total,
       CAST(round(outstanding_amount, 2) AS DECIMAL(18,2)) AS outstanding_amount,
       CAST(DATE '2026-06-30' - due_date AS INTEGER) AS days_overdue
FROM sales_invoices
WHERE docstatus = 1 AND outstanding_amount > 0 AND due_date < DATE '2026-06-30'
