SELECT name, item_code, warehouse, expiry_date,
       CASE WHEN expiry_date < DATE '2026-06-30' THEN 'expired' ELSE 'expiring' END AS alert,
       CASE WHEN expiry_date < DATE '2026-06-30' THEN 'Expired' ELSE 'Active' END AS new_status,
       CAST(abs(expiry_date - DATE '2026-06-30') AS INTEGER) AS days
FROM item_lots WHERE status = 'Active' AND expiry_date IS NOT NULL AND expiry_date <= DATE '2026-07-14'
