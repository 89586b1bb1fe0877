WITH good AS (SELECT split_part(item_code, '-', 1) AS prefix, max(CAST(split_part(item_code, '-', 2) AS DECIMAL(38,0))) AS top
              FROM item_master WHERE regexp_full_match(item_code, '[A-Z]+-[0-9]{4,}') GROUP BY 1),
bad AS (SELECT item_code AS old_code, item_name, coalesce(item_group, 'General') AS g FROM item_master
        WHERE NOT regexp_full_match(item_code, '[A-Z]+-[0-9]{4,}')),
p AS (SELECT *, CASE g WHEN 'Rice & Grains' THEN 'RICE' WHEN 'Pasta & Noodles' THEN 'PASTA' WHEN 'Spices & Herbs' THEN 'SPICE'
  WHEN 'Oils & Ghee' THEN 'OIL' WHEN 'Pickles & Olives' THEN 'PICKLE' WHEN 'Beans & Pulses' THEN 'BEAN' WHEN 'Beverages' THEN 'BEV'
  WHEN 'Dairy & Cheese' THEN 'DAIRY' WHEN 'Nuts & Seeds' THEN 'NUTS' WHEN 'Snacks & Sweets' THEN 'SNACK'
  WHEN 'Condiments & Sauces' THEN 'COND' WHEN 'Personal Care' THEN 'CARE' WHEN 'Charcoal' THEN 'CHARC' ELSE 'GEN' END AS prefix FROM bad),
n AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY g, lower(item_name), old_code) AS k FROM p)
SELECT old_code, prefix || '-' || lpad(CAST(CAST(coalesce(top, 0) + k AS BIGINT) AS VARCHAR), 4, '0') AS new_code
FROM n LEFT JOIN good USING (prefix)
