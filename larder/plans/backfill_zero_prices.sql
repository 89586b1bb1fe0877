SELECT item_code, 'Standard Selling' AS price_list, CAST(0 AS DECIMAL(18,4)) AS price_list_rate, 'USD' AS currency,
       true AS selling
FROM item_master WHERE item_code NOT IN (SELECT item_code FROM item_prices WHERE price_list = 'Standard Selling')
