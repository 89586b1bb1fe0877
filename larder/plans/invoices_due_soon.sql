SELECT name, customer, due_date, grand_total, outstanding_amount FROM sales_invoices
WHERE docstatus = 1 AND NOT is_return AND due_date <= DATE '2026-07-07'
