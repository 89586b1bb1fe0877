SELECT item_group, count(*) AS items, count(*) FILTER (WHERE NOT disabled) AS enabled,
       count(*) FILTER (WHERE cases_on_hand > 0) AS in_stock
FROM item_master GROUP BY item_group
