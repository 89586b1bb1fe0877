SELECT docstatus,
       CASE docstatus WHEN 0 THEN 'Draft' WHEN 1 THEN 'Submitted' WHEN 2 THEN 'Cancelled' ELSE 'Unknown' END AS state,
       count(*) AS invoices, count(*) FILTER (WHERE is_return) AS returns,
       count(*) FILTER (WHERE update_stock) AS stock_updating
FROM sales_invoices GROUP BY docstatus
