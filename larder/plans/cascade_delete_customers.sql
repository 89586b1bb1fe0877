WITH r AS (SELECT name FROM customer_accounts WHERE disabled),
gi AS (SELECT name FROM sales_invoices WHERE customer IN (SELECT name FROM r))
SELECT 'customer_accounts' AS table_name, count(*) FILTER (WHERE disabled) AS deleted_rows,
       count(*) FILTER (WHERE NOT disabled) AS remaining_rows FROM customer_accounts
UNION ALL
SELECT 'sales_invoices', count(*) FILTER (WHERE name IN (SELECT name FROM gi)),
       count(*) FILTER (WHERE name NOT IN (SELECT name FROM gi)) FROM sales_invoices
UNION ALL
SELECT 'invoice_lines', count(*) FILTER (WHERE parent IN (SELECT name FROM gi)),
       count(*) FILTER (WHERE parent IS NULL OR parent NOT IN (SELECT name FROM gi)) FROM invoice_lines
UNION ALL
SELECT 'doc_events',
       count(*) FILTER (WHERE coalesce(customer IN (SELECT name FROM r), false)
                           OR coalesce(doc_name IN (SELECT name FROM gi UNION SELECT name FROM r), false)),
       count(*) FILTER (WHERE NOT (coalesce(customer IN (SELECT name FROM r), false)
                           OR coalesce(doc_name IN (SELECT name FROM gi UNION SELECT name FROM r), false)))
FROM doc_events
