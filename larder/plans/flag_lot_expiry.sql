SELECT name, item_code, expiry_date, CAST(expiry_date - DATE '2026-06-30' AS INTEGER) AS days_to_expiry,
       CASE WHEN expiry_date - DATE '2026-06-30' < 0 THEN 'expired'
            WHEN expiry_date - DATE '2026-06-30' <= 30 THEN 'expiring' END AS flag
FROM item_lots
