SELECT 'sales_invoices' AS table_name, count(*) AS before_rows, count(*) FILTER (WHERE docstatus = 2) AS deleted_rows,
       count(*) FILTER (WHERE docstatus <> 2) AS after_rows FROM sales_invoices
UNION ALL
SELECT 'invoice_lines', count(*), count(*) FILTER (WHERE parent IN (SELECT name FROM sales_invoices WHERE docstatus = 2)),
       count(*) FILTER (WHERE parent NOT IN (SELECT name FROM sales_invoices WHERE docstatus = 2)) FROM invoice_lines
UNION ALL
SELECT 'stock_ledger', count(*),
       count(*) FILTER (WHERE is_cancelled AND NOT (voucher_type = 'Stock Reconciliation' AND posting_ts = TIMESTAMP '2025-07-01 08:00:00')),
       count(*) FILTER (WHERE NOT is_cancelled OR (voucher_type = 'Stock Reconciliation' AND posting_ts = TIMESTAMP '2025-07-01 08:00:00'))
FROM stock_ledger
UNION ALL
SELECT 'bins', count(*), 0, count(*) FROM bins
