WITH x AS (SELECT item_code AS old_code, item_name, coalesce(item_group, 'General') AS g FROM item_master),
y AS (SELECT *, CASE g WHEN 'Rice & Grains' THEN 'RICE' WHEN 'Pasta & Noodles' THEN 'PASTA' WHEN 'Spices & Herbs' THEN 'SPICE'
  WHEN 'Oils & Ghee' THEN 'OIL' WHEN 'Pickles & Olives' THEN 'PICKLE' WHEN 'Beans & Pulses' THEN 'BEAN' WHEN 'Beverages' THEN 'BEV'
  WHEN 'Dairy & Cheese' THEN 'DAIRY' WHEN 'Nuts & Seeds' THEN 'NUTS' WHEN 'Snacks & Sweets' THEN 'SNACK'
  WHEN 'Condiments & Sauces' THEN 'COND' WHEN 'Personal Care' THEN 'CARE' WHEN 'Charcoal' THEN 'CHARC' ELSE 'GEN' END AS prefix FROM x),
z AS (SELECT *, prefix || '-' || lpad(CAST(row_number() OVER (PARTITION BY prefix ORDER BY g, lower(item_name), old_code) AS VARCHAR), 4, '0') AS new_code FROM y)
SELECT old_code, new_code, item_name FROM z WHERE new_code <> old_code
