SELECT * FROM (VALUES
  ('item_master', (SELECT count(*) FROM item_master), false), ('item_prices', (SELECT count(*) FROM item_prices), false),
  ('price_feed', (SELECT count(*) FROM price_feed), false), ('stock_sheet', (SELECT count(*) FROM stock_sheet), false),
  ('stock_ledger', (SELECT count(*) FROM stock_ledger), false), ('bins', (SELECT count(*) FROM bins), false),
  ('sales_invoices', (SELECT count(*) FROM sales_invoices), false), ('invoice_lines', (SELECT count(*) FROM invoice_lines), false),
  ('item_lots', (SELECT count(*) FROM item_lots), false), ('customer_accounts', (SELECT count(*) FROM customer_accounts), false),
  ('doc_events', (SELECT count(*) FROM doc_events), false), ('app_users', (SELECT count(*) FROM app_users), false)
) AS t(table_name, rows, error)
