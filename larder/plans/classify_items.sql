SELECT item_code, item_group AS stored_group,
  {category of lower(coalesce(description, ''))} AS category,
  'description' AS preset
FROM item_master
