SELECT l.name AS lot, l.stock_entry AS reference, l.item_code, i.item_name, l.expiry_date, l.received_date,
       CAST(l.qty AS DECIMAL(18,4)) AS qty, l.warehouse, 'Active' AS status
FROM item_lots l LEFT JOIN (SELECT item_code, max(item_name) AS item_name FROM item_master GROUP BY 1) i USING (item_code)
WHERE l.stock_entry <> '' AND l.expiry_date IS NOT NULL AND l.warehouse <> ''
