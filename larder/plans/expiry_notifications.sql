WITH s AS (SELECT name, item_code, expiry_date,
                  CASE WHEN expiry_date < DATE '2026-06-30' THEN 'expired' ELSE 'expiring' END AS alert,
                  CAST(abs(expiry_date - DATE '2026-06-30') AS INTEGER) AS days
           FROM item_lots WHERE status = 'Active' AND expiry_date IS NOT NULL AND expiry_date <= DATE '2026-07-14'),
u AS (SELECT name AS user_name FROM app_users WHERE enabled AND user_type = 'System User')
SELECT s.name AS lot_name, u.user_name, s.alert, s.days, printf('Lot %s of %s: %s', s.name, s.item_code, s.alert) AS subject,
       CASE WHEN s.alert = 'expired'
            THEN printf('Lot %s of item %s expired %d days ago (on %s).', s.name, s.item_code, s.days, CAST(s.expiry_date AS VARCHAR))
            ELSE printf('Lot %s of item %s expires in %d days (on %s).', s.name, s.item_code, s.days, CAST(s.expiry_date AS VARCHAR)) END AS body
FROM s, u
