SELECT item_code, item_name, brand, item_group FROM item_master
WHERE NOT disabled AND lower(item_group) = 'beverages'
  AND (lower(item_code) LIKE '%water%' OR lower(item_name) LIKE '%water%')
