WITH c AS (SELECT item_code, name AS lot_name, expiry_date,
                  row_number() OVER (PARTITION BY item_code ORDER BY expiry_date, name) AS r
           FROM item_lots WHERE status IN ('Active', 'Expired') AND expiry_date IS NOT NULL),
f AS (SELECT item_code, lot_name, expiry_date,
             CASE WHEN expiry_date < DATE '2026-06-30' THEN 'expired'
                  WHEN expiry_date <= DATE '2026-07-30' THEN 'expiring' END AS flag
      FROM c WHERE r <= 10)
SELECT l.parent, CAST(l.idx AS INTEGER) AS idx, l.item_code, f.lot_name, f.expiry_date, f.flag
FROM invoice_lines l JOIN f ON l.item_code = f.item_code
WHERE f.flag IS NOT NULL AND l.parent IN (SELECT name FROM sales_invoices WHERE docstatus = 0)
