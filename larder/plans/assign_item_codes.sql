WITH x AS (SELECT item_code, src_row, CASE item_group WHEN 'Beans & Pulses' THEN 'BEAN' WHEN 'Rice & Grains' THEN 'GRAIN'
  WHEN 'Oils & Ghee' THEN 'OIL' WHEN 'Beverages' THEN 'BEV' WHEN 'Snacks & Sweets' THEN 'SNACK' WHEN 'Nuts & Seeds' THEN 'NUT'
  WHEN 'Dairy & Cheese' THEN 'DAIRY' WHEN 'Spices & Herbs' THEN 'SPICE' WHEN 'Pickles & Olives' THEN 'PICKLE'
  WHEN 'Pasta & Noodles' THEN 'PASTA' WHEN 'Condiments & Sauces' THEN 'COND' WHEN 'Charcoal' THEN 'CHAR' WHEN 'General' THEN 'GEN'
  ELSE 'ITEM' END AS prefix FROM item_master)
SELECT item_code, prefix, prefix || '-' || lpad(CAST(row_number() OVER (PARTITION BY prefix ORDER BY src_row, item_code) AS VARCHAR), 4, '0') AS new_code
FROM x
